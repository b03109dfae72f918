SELECT 'category' AS kind, name, '#' || replace(replace(name, ' ', '_'), '&', 'and') AS hashtag
FROM (SELECT DISTINCT category_name AS name FROM video_categories)
UNION ALL
SELECT 'channel' AS kind, name, '#' || replace(name, ' ', '_') AS hashtag
FROM (SELECT DISTINCT channel_name AS name FROM channel_info)
