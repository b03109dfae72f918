SELECT v.*, c.category_name
FROM daily_top_videos v
LEFT JOIN video_categories c ON CAST(v.video_category_id AS VARCHAR) = CAST(c.category_id AS VARCHAR)
