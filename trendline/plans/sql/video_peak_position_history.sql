WITH fetches AS (
  SELECT * REPLACE (upper(region) AS region) FROM chart_responses r
  WHERE response_id = (SELECT min(response_id) FROM chart_responses r2
                       WHERE upper(r2.region) = upper(r.region) AND r2.capture_date = r.capture_date AND r2.etag = r.etag)),
items AS (
  SELECT region, capture_date, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS item
  FROM fetches),
pos AS (
  SELECT region, item.id AS video_id, capture_date, min(item_pos) AS best_position,
         max(CASE WHEN regexp_full_match(item.statistics.viewCount, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(item.statistics.viewCount, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END) AS video_views
  FROM items WHERE item IS NOT NULL AND item.id IS NOT NULL GROUP BY ALL)
SELECT p.region, p.video_id, p.capture_date, p.best_position, y.best_position AS prev_position,
       CAST(y.best_position - p.best_position AS INTEGER) AS climb, p.video_views
FROM pos p
LEFT JOIN pos y ON y.region = p.region AND y.video_id = p.video_id AND y.capture_date = p.capture_date - INTERVAL 1 DAY
