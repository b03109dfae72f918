WITH vd AS (
  SELECT channel_id, video_captured_at, video_id, max(video_views) AS video_views
  FROM daily_top_videos GROUP BY ALL),
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id
                                 ORDER BY video_captured_at, video_views DESC NULLS LAST, video_id) AS rn
    FROM vd) WHERE rn = 1)
SELECT f.channel_id, f.video_captured_at AS first_day, f.video_id AS first_video_id,
       f.video_views AS first_video_views,
       CAST((SELECT count(DISTINCT video_captured_at) FROM vd WHERE vd.channel_id = f.channel_id) AS INTEGER) AS chart_days,
       CAST((SELECT count(DISTINCT video_id) FROM vd WHERE vd.channel_id = f.channel_id) AS INTEGER) AS videos
FROM first f
