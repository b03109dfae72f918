WITH f AS (
  SELECT video_id, min(video_captured_at) AS first_day, min(video_published) AS published
  FROM daily_top_videos GROUP BY video_id),
cat AS (
  SELECT v.video_id, min(v.video_category_id) AS video_category_id
  FROM daily_top_videos v JOIN f ON v.video_id = f.video_id AND v.video_captured_at = f.first_day
  GROUP BY v.video_id),
x AS (
  SELECT f.video_id, coalesce(c.category_name, 'unknown') AS category_name,
         (epoch_us(CAST(f.first_day AS TIMESTAMP)) - epoch_us(f.published)) / 3600000000.0 AS lag
  FROM f JOIN cat USING (video_id) LEFT JOIN video_categories c ON c.category_id = cat.video_category_id)
SELECT category_name, CAST(count(*) AS BIGINT) AS videos, CAST(avg(lag) AS DOUBLE) AS avg_lag_hours,
       CAST(max(lag) AS DOUBLE) AS max_lag_hours, CAST(count(*) FILTER (WHERE lag < 24) AS BIGINT) AS same_day
FROM x GROUP BY category_name
