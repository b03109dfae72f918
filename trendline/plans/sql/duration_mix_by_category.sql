WITH last_day AS (
  SELECT video_id, max(video_duration) AS duration, max(video_captured_at) AS ld
  FROM daily_top_videos GROUP BY video_id),
cat AS (
  SELECT v.video_id, min(v.video_category_id) AS video_category_id
  FROM daily_top_videos v JOIN last_day l ON v.video_id = l.video_id AND v.video_captured_at = l.ld
  GROUP BY v.video_id),
x AS (
  SELECT coalesce(c.category_name, 'unknown') AS category_name,
         CASE WHEN duration = 0 THEN 'live' WHEN duration < 60 THEN 'short' WHEN duration < 1200 THEN 'medium'
              WHEN duration < 3600 THEN 'long' ELSE 'very_long' END AS bucket
  FROM last_day l JOIN cat USING (video_id) LEFT JOIN video_categories c ON c.category_id = cat.video_category_id),
g AS (SELECT category_name, bucket, count(*) AS videos FROM x GROUP BY ALL)
SELECT category_name, bucket, CAST(videos AS BIGINT) AS videos,
       CAST(videos AS DOUBLE) / sum(videos) OVER (PARTITION BY category_name) AS share
FROM g
