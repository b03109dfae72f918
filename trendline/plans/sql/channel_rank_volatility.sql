WITH fetches AS (
  SELECT * REPLACE (upper(region) AS region) FROM chart_responses r
  WHERE response_id = (SELECT min(response_id) FROM chart_responses r2
                       WHERE upper(r2.region) = upper(r.region) AND r2.capture_date = r.capture_date AND r2.etag = r.etag)),
items AS (
  SELECT region, capture_date, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS item
  FROM fetches),
pos AS (
  SELECT region, item.id AS video_id, capture_date, min(item_pos) AS best_position,
         min(item.snippet.channelId) AS channel_id
  FROM items WHERE item IS NOT NULL AND item.id IS NOT NULL GROUP BY ALL),
moved AS (
  SELECT p.region, p.channel_id, p.capture_date, p.best_position, y.best_position AS prev_position
  FROM pos p
  LEFT JOIN pos y ON y.region = p.region AND y.video_id = p.video_id AND y.capture_date = p.capture_date - INTERVAL 1 DAY
  WHERE p.channel_id IS NOT NULL)
SELECT region, channel_id, CAST(capture_date - CAST(dayofweek(capture_date) AS INTEGER) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS listings, min(best_position) AS best_position,
       CAST(count(prev_position) AS BIGINT) AS moves,
       avg(abs(prev_position - best_position)) AS mean_abs_move
FROM moved GROUP BY ALL
