WITH d AS (
  SELECT video_id, video_captured_at, max(video_views) AS views FROM daily_top_videos GROUP BY ALL),
s AS (
  SELECT *, video_captured_at - CAST(row_number() OVER (PARTITION BY video_id ORDER BY video_captured_at) AS INTEGER) AS grp
  FROM d)
SELECT video_id, min(video_captured_at) AS run_start, max(video_captured_at) AS run_end,
       CAST(count(*) AS INTEGER) AS days, max(views) AS peak_views
FROM s GROUP BY video_id, grp
