SELECT c.category_name, CAST(count(*) AS BIGINT) AS occurrences
FROM daily_top_videos v LEFT JOIN video_categories c ON v.video_category_id = c.category_id
GROUP BY c.category_name
