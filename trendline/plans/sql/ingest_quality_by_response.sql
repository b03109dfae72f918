WITH per AS (
  SELECT response_id, region, capture_date, etag,
         CAST(coalesce(len(items), 0) AS INTEGER) AS items_total,
         CAST(coalesce(len(list_filter(items, lambda u: u IS NULL)), 0) AS INTEGER) AS items_null,
         CAST(coalesce(len(list_filter(items, lambda u: u IS NOT NULL AND (u.id) IS NOT NULL AND (u.kind) IS NOT NULL AND (u.snippet.liveBroadcastContent) IS NOT NULL AND (u.snippet.channelId) IS NOT NULL AND (u.snippet.categoryId) IS NOT NULL AND (u.snippet.title) IS NOT NULL AND (u.snippet.description) IS NOT NULL AND (CASE WHEN regexp_full_match(substr(u.snippet.publishedAt, 1, length(u.snippet.publishedAt) - 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(substr(u.snippet.publishedAt, 1, length(u.snippet.publishedAt) - 1) || 'Z' AS TIMESTAMPTZ) END) IS NOT NULL AND (CASE WHEN u.contentDetails.duration IS NULL THEN NULL ELSE (CASE WHEN contains(substr(u.contentDetails.duration, 3), 'H') THEN TRY_CAST(regexp_extract(substr(u.contentDetails.duration, 3), '([0-9]+)H', 1) AS BIGINT) * 3600 ELSE 0 END) + (CASE WHEN contains(substr(u.contentDetails.duration, 3), 'M') THEN TRY_CAST(regexp_extract(substr(u.contentDetails.duration, 3), '([0-9]+)M', 1) AS BIGINT) * 60 ELSE 0 END) + (CASE WHEN contains(substr(u.contentDetails.duration, 3), 'S') THEN TRY_CAST(regexp_extract(substr(u.contentDetails.duration, 3), '([0-9]+)S', 1) AS BIGINT) * 1 ELSE 0 END) END) IS NOT NULL AND (CASE WHEN regexp_full_match(u.statistics.viewCount, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(u.statistics.viewCount, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END) IS NOT NULL AND (CASE WHEN u.statistics.likeCount IS NULL THEN CAST(0 AS BIGINT) ELSE CASE WHEN regexp_full_match(u.statistics.likeCount, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(u.statistics.likeCount, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END END) IS NOT NULL AND (CASE WHEN u.statistics.commentCount IS NULL THEN CAST(0 AS BIGINT) ELSE CASE WHEN regexp_full_match(u.statistics.commentCount, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(u.statistics.commentCount, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END END) IS NOT NULL)), 0) AS INTEGER) AS valid
  FROM chart_responses)
SELECT response_id, region, capture_date, items_total, items_null, valid,
       CAST(items_total - valid AS INTEGER) AS rejected,
       CASE WHEN min(response_id) OVER (PARTITION BY region, capture_date, etag) <> response_id
            THEN min(response_id) OVER (PARTITION BY region, capture_date, etag) END AS duplicate_of
FROM per
