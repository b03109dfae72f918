WITH w AS (
  SELECT * FROM daily_top_videos WHERE video_captured_at BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'),
best AS (
  SELECT video_id, video_title, channel_id, video_views AS max_views,
         count(DISTINCT video_captured_at) OVER (PARTITION BY video_id) AS days_on_chart,
         row_number() OVER (PARTITION BY video_id ORDER BY video_views DESC, video_captured_at DESC,
                            video_title, channel_id) AS rn
  FROM w)
SELECT CAST(row_number() OVER (ORDER BY max_views DESC, video_id) AS INTEGER) AS rank,
       video_id, video_title, channel_id, max_views, CAST(days_on_chart AS INTEGER) AS days_on_chart
FROM best WHERE rn = 1
ORDER BY max_views DESC, video_id LIMIT 5
