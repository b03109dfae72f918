WITH fetches AS (
  SELECT * FROM chart_responses r
  WHERE region = 'PL'
    AND response_id = (SELECT min(response_id) FROM chart_responses r2
                       WHERE r2.region = 'PL' AND r2.capture_date = r.capture_date AND r2.etag = r.etag)),
items AS (
  SELECT response_id, capture_date, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos,
         unnest(items) AS item
  FROM fetches)
SELECT capture_date, item.id AS video_id, min(item_pos) AS best_position,
       CAST(count(DISTINCT response_id) AS BIGINT) AS fetches,
       min(fetched_at) AS first_fetched_at
FROM items JOIN (SELECT response_id, fetched_at FROM chart_responses) f USING (response_id)
WHERE item_pos <= 100 AND item IS NOT NULL AND item.id IS NOT NULL GROUP BY ALL
