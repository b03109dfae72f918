WITH d AS (
  SELECT video_id, video_captured_at, max(video_views) AS views FROM daily_top_videos GROUP BY ALL)
SELECT a.video_id, a.video_captured_at, a.views, b.views AS prev_views, a.views - b.views AS gain,
       CASE WHEN b.views IS NULL OR b.views = 0 THEN NULL ELSE CAST(a.views - b.views AS DOUBLE) / b.views END AS growth
FROM d a LEFT JOIN d b ON a.video_id = b.video_id AND b.video_captured_at = a.video_captured_at - 1
