WITH n AS (
  SELECT v.channel_id, coalesce(c.category_name, 'unknown') AS category_name, count(*) AS appearances
  FROM daily_top_videos v LEFT JOIN video_categories c ON v.video_category_id = c.category_id
  GROUP BY ALL)
SELECT channel_id, category_name, CAST(appearances AS BIGINT) AS appearances,
       CAST(appearances AS DOUBLE) / sum(appearances) OVER (PARTITION BY channel_id) AS share
FROM n
