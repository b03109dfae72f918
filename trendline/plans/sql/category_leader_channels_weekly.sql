WITH c AS (
  SELECT CAST(v.video_captured_at - CAST(dayofweek(v.video_captured_at) AS INTEGER) AS DATE) AS week_start,
         k.category_name, v.channel_id, count(*) AS appearances
  FROM daily_top_videos v JOIN video_categories k ON v.video_category_id = k.category_id
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY week_start, category_name ORDER BY appearances DESC, channel_id) AS rn,
         sum(appearances) OVER (PARTITION BY week_start, category_name) AS total,
         count(*) OVER (PARTITION BY week_start, category_name) AS channels
  FROM c)
SELECT week_start, category_name, channel_id, CAST(appearances AS BIGINT) AS appearances,
       CAST(appearances AS DOUBLE) / CAST(total AS DOUBLE) AS share, CAST(channels AS INTEGER) AS channels
FROM r WHERE rn = 1
