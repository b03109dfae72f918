WITH r AS (SELECT *, upper(region) AS reg FROM chart_responses),
fetches AS (
  SELECT * FROM r
  WHERE response_id = (SELECT min(response_id) FROM r r2
                       WHERE r2.reg = r.reg AND r2.capture_date = r.capture_date AND r2.etag = r.etag)),
items AS (
  SELECT reg, capture_date, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS item
  FROM fetches),
per AS (
  SELECT capture_date, item.id AS video_id, list_sort(list_distinct(list(reg))) AS regions,
         min(item_pos) AS best_position
  FROM items WHERE item IS NOT NULL AND item.id IS NOT NULL GROUP BY ALL)
SELECT capture_date, video_id, regions, CAST(len(regions) AS INTEGER) AS region_count, best_position
FROM per WHERE len(regions) > 1
