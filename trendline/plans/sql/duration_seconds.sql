WITH items AS (
  SELECT response_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS item
  FROM chart_responses)
SELECT response_id, item_pos, item.contentDetails.duration AS duration,
       CASE WHEN item.contentDetails.duration IS NULL THEN NULL ELSE (CASE WHEN contains(substr(item.contentDetails.duration, 3), 'H') THEN TRY_CAST(regexp_extract(substr(item.contentDetails.duration, 3), '([0-9]+)H', 1) AS BIGINT) * 3600 ELSE 0 END) + (CASE WHEN contains(substr(item.contentDetails.duration, 3), 'M') THEN TRY_CAST(regexp_extract(substr(item.contentDetails.duration, 3), '([0-9]+)M', 1) AS BIGINT) * 60 ELSE 0 END) + (CASE WHEN contains(substr(item.contentDetails.duration, 3), 'S') THEN TRY_CAST(regexp_extract(substr(item.contentDetails.duration, 3), '([0-9]+)S', 1) AS BIGINT) * 1 ELSE 0 END) END AS seconds
FROM items WHERE item IS NOT NULL
