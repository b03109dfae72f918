WITH v AS (
  SELECT CAST(d.video_captured_at - CAST(dayofweek(d.video_captured_at) AS INTEGER) AS DATE) AS week_start,
         c.category_name, d.video_id,
         max(CASE WHEN d.default_audio_language = 'pl' THEN 1 ELSE 0 END) AS m
  FROM daily_top_videos d JOIN video_categories c ON d.video_category_id = c.category_id
  GROUP BY ALL)
SELECT week_start, category_name, CAST(count(*) AS BIGINT) AS videos, CAST(sum(m) AS BIGINT) AS language_videos,
       CAST(sum(m) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share
FROM v GROUP BY week_start, category_name
