WITH r AS (
  SELECT video_captured_at, video_id, default_audio_language = 'pl' AS exact,
         split_part(lower(regexp_replace(default_audio_language,
           '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '-', 1) AS base
  FROM daily_top_videos),
n AS (
  SELECT *, CASE WHEN base IS NULL OR base = '' THEN 'unknown' ELSE base END AS language FROM r),
d AS (SELECT video_captured_at, count(DISTINCT video_id) AS dv FROM n GROUP BY 1)
SELECT n.video_captured_at, n.language, CAST(count(DISTINCT n.video_id) AS BIGINT) AS videos,
       CAST(count(DISTINCT CASE WHEN n.exact THEN n.video_id END) AS BIGINT) AS exact_pl_videos,
       CAST(count(DISTINCT n.video_id) AS DOUBLE) / any_value(d.dv) AS share
FROM n JOIN d USING (video_captured_at) GROUP BY n.video_captured_at, n.language
