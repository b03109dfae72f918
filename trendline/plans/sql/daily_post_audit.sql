WITH posts AS (
  SELECT DISTINCT as_of, video_id, as_of - 1 AS day FROM post_receipts
  WHERE report = 'daily_top' AND status_code = 201 AND video_id IS NOT NULL),
named AS (
  SELECT video_captured_at AS day, video_id, video_views AS views, category_name
  FROM daily_top_videos JOIN video_categories ON category_id = video_category_id WHERE default_audio_language = 'pl'),
best AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY day, category_name ORDER BY views DESC, video_id) = 1),
own AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY day, video_id ORDER BY views DESC, category_name) = 1)
SELECT p.as_of, p.video_id, o.category_name, o.views, b.video_id AS best_video_id, b.views AS best_views,
       CASE WHEN o.views IS NULL THEN 'ineligible' WHEN b.video_id = p.video_id THEN 'best' ELSE 'beaten' END AS verdict
FROM posts p LEFT JOIN own o ON o.day = p.day AND o.video_id = p.video_id
LEFT JOIN best b ON b.day = o.day AND b.category_name = o.category_name
WHERE p.day IN (SELECT video_captured_at FROM daily_top_videos)
