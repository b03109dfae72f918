WITH p AS (SELECT DISTINCT video_id, video_captured_at, video_title FROM daily_top_videos),
l AS (
  SELECT *, lag(video_title) OVER (PARTITION BY video_id ORDER BY video_captured_at, video_title) AS old_title
  FROM p)
SELECT video_id, video_captured_at AS changed_on, old_title, video_title AS new_title
FROM l WHERE old_title IS NOT NULL AND old_title <> video_title
