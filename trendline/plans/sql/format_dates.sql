SELECT video_captured_at AS as_of,
       CAST(video_captured_at - INTERVAL 1 DAY AS DATE) AS day_before,
       CAST(video_captured_at - INTERVAL 7 DAY AS DATE) AS week_before,
       strftime(video_captured_at - INTERVAL 1 DAY, '%Y-%m-%d') AS day_text,
       strftime(video_captured_at - INTERVAL 7 DAY, '%d.%m.%Y') || ' - ' || strftime(video_captured_at, '%d.%m.%Y') AS range_label
FROM daily_top_videos GROUP BY video_captured_at
