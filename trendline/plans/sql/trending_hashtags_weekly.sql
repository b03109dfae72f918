WITH rows AS (
  SELECT CAST(video_captured_at - CAST(dayofweek(video_captured_at) AS INTEGER) AS DATE) AS week_start, video_id,
         video_title, video_description FROM daily_top_videos),
totals AS (SELECT week_start, count(DISTINCT video_id) AS total FROM rows GROUP BY week_start),
tags AS (
  SELECT week_start, video_id, unnest(regexp_extract_all(video_title, '#([\p{L}\p{Nd}_]+)', 1)) AS tag FROM rows
  UNION ALL
  SELECT week_start, video_id, unnest(regexp_extract_all(video_description, '#([\p{L}\p{Nd}_]+)', 1)) FROM rows),
shares AS (
  SELECT week_start, lower(tag) AS hashtag, count(DISTINCT video_id) AS videos, count(DISTINCT video_id) / any_value(total) AS share
  FROM tags JOIN totals USING (week_start) GROUP BY ALL)
SELECT s.week_start, s.hashtag, s.videos, s.share, CASE WHEN t.total IS NOT NULL THEN coalesce(p.share, 0) END AS previous_share
FROM shares s LEFT JOIN shares p ON p.hashtag = s.hashtag AND p.week_start = s.week_start - 7
LEFT JOIN totals t ON t.week_start = s.week_start - 7
