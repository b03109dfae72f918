WITH fetches AS (
  SELECT * FROM chart_responses r
  WHERE region = 'PL'
    AND response_id = (SELECT min(response_id) FROM chart_responses r2
                       WHERE r2.region = 'PL' AND r2.capture_date = r.capture_date AND r2.etag = r.etag)),
items AS (
  SELECT response_id, capture_date, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos,
         unnest(items) AS item
  FROM fetches),
flat AS (
  SELECT response_id, item_pos, capture_date, item IS NULL AS null_item,
         item.id AS video_id, item.kind AS kind, item.snippet.liveBroadcastContent AS live_broadcast,
         item.snippet.channelId AS channel_id, item.snippet.categoryId AS video_category_id,
         item.snippet.title AS video_title, item.snippet.description AS video_description,
         coalesce(item.snippet.defaultLanguage, '') AS default_language,
         coalesce(item.snippet.defaultAudioLanguage, '') AS default_audio_language,
         CASE WHEN regexp_full_match(substr(item.snippet.publishedAt, 1, length(item.snippet.publishedAt) - 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(substr(item.snippet.publishedAt, 1, length(item.snippet.publishedAt) - 1) || 'Z' AS TIMESTAMPTZ) END AS video_published,
         CASE WHEN item.contentDetails.duration IS NULL THEN NULL ELSE (CASE WHEN contains(substr(item.contentDetails.duration, 3), 'H') THEN TRY_CAST(regexp_extract(substr(item.contentDetails.duration, 3), '([0-9]+)H', 1) AS BIGINT) * 3600 ELSE 0 END) + (CASE WHEN contains(substr(item.contentDetails.duration, 3), 'M') THEN TRY_CAST(regexp_extract(substr(item.contentDetails.duration, 3), '([0-9]+)M', 1) AS BIGINT) * 60 ELSE 0 END) + (CASE WHEN contains(substr(item.contentDetails.duration, 3), 'S') THEN TRY_CAST(regexp_extract(substr(item.contentDetails.duration, 3), '([0-9]+)S', 1) AS BIGINT) * 1 ELSE 0 END) END AS video_duration,
         CASE WHEN regexp_full_match(item.statistics.viewCount, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(item.statistics.viewCount, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS video_views,
         CASE WHEN item.statistics.likeCount IS NULL THEN CAST(0 AS BIGINT) ELSE CASE WHEN regexp_full_match(item.statistics.likeCount, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(item.statistics.likeCount, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END END AS video_likes,
         CASE WHEN item.statistics.commentCount IS NULL THEN CAST(0 AS BIGINT) ELSE CASE WHEN regexp_full_match(item.statistics.commentCount, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(item.statistics.commentCount, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END END AS video_comments,
         capture_date AS video_captured_at
  FROM items)
SELECT video_id, kind, live_broadcast, channel_id, video_category_id, video_title, video_description, default_language, default_audio_language, video_published, video_duration, video_views, video_likes, video_comments, video_captured_at FROM flat WHERE NOT null_item AND video_id IS NOT NULL AND kind IS NOT NULL AND live_broadcast IS NOT NULL AND channel_id IS NOT NULL AND video_category_id IS NOT NULL AND video_title IS NOT NULL AND video_description IS NOT NULL AND default_language IS NOT NULL AND default_audio_language IS NOT NULL AND video_published IS NOT NULL AND video_duration IS NOT NULL AND video_views IS NOT NULL AND video_likes IS NOT NULL AND video_comments IS NOT NULL AND video_captured_at IS NOT NULL
