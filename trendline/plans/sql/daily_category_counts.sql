WITH per_video AS (
  SELECT v.video_captured_at, c.category_name, v.video_id,
         count(*) AS n, max(v.video_views) AS mv
  FROM daily_top_videos v LEFT JOIN video_categories c ON v.video_category_id = c.category_id
  GROUP BY ALL)
SELECT video_captured_at, category_name, CAST(sum(n) AS BIGINT) AS occurrences,
       CAST(count(*) AS BIGINT) AS videos, CAST(sum(mv) AS BIGINT) AS views
FROM per_video GROUP BY ALL
