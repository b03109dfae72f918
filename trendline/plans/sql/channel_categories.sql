SELECT channel_id, video_category_id, min(video_captured_at) AS first_seen,
       max(video_captured_at) AS last_seen, CAST(count(*) AS BIGINT) AS appearances
FROM daily_top_videos GROUP BY channel_id, video_category_id
