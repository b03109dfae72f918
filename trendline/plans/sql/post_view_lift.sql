WITH posts AS (
  SELECT DISTINCT as_of, video_id FROM post_receipts WHERE report = 'daily_top' AND status_code = 201 AND video_id IS NOT NULL),
days AS (SELECT video_id, video_captured_at AS d, max(video_views) AS v, min(video_category_id) AS c FROM daily_top_videos GROUP BY ALL),
growth AS (
  SELECT a.video_id, a.d + 1 AS as_of, a.c, a.v AS views_before, b.v AS views_after, b.v / a.v AS growth
  FROM days a JOIN days b ON b.video_id = a.video_id AND b.d = a.d + 2 WHERE a.v > 0),
peers AS (
  SELECT as_of, c, count(*) AS peers, median(growth) AS peer_growth FROM growth g
  WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.video_id = g.video_id AND p.as_of BETWEEN g.as_of - 1 AND g.as_of + 1) GROUP BY ALL)
SELECT as_of, video_id, views_before, views_after, growth, coalesce(peers, 0) AS peers, peer_growth
FROM growth JOIN posts USING (as_of, video_id) LEFT JOIN peers USING (as_of, c)
