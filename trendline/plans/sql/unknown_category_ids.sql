SELECT v.video_category_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT v.video_id) AS BIGINT) AS videos,
       min(v.video_captured_at) AS first_seen, max(v.video_captured_at) AS last_seen
FROM daily_top_videos v
WHERE NOT EXISTS (SELECT 1 FROM video_categories c WHERE c.category_id = v.video_category_id)
GROUP BY v.video_category_id
