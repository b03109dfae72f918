WITH w AS (
  SELECT video_captured_at - CAST(dayofweek(video_captured_at) AS INTEGER) AS week_start, channel_id, video_id
  FROM daily_top_videos),
c AS (
  SELECT week_start, channel_id, count(*) AS appearances, count(DISTINCT video_id) AS videos
  FROM w GROUP BY ALL)
SELECT CAST(week_start AS DATE) AS week_start, channel_id, CAST(appearances AS BIGINT) AS appearances,
       CAST(videos AS BIGINT) AS videos,
       CAST(appearances AS DOUBLE) / sum(appearances) OVER (PARTITION BY week_start) AS share,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY appearances DESC, channel_id) AS INTEGER) AS rank_in_week
FROM c
