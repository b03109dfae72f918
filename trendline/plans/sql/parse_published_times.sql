WITH v AS (
  SELECT response_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS item
  FROM chart_responses),
c AS (
  SELECT response_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_pos, unnest(items) AS item
  FROM channel_responses)
SELECT 'video' AS source, response_id, item_pos, item.snippet.publishedAt AS raw,
       CASE WHEN regexp_full_match(substr(item.snippet.publishedAt, 1, length(item.snippet.publishedAt) - 1),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
            THEN TRY_CAST(substr(item.snippet.publishedAt, 1, length(item.snippet.publishedAt) - 1) || 'Z' AS TIMESTAMPTZ) END AS published
FROM v WHERE item IS NOT NULL
UNION ALL
SELECT 'channel' AS source, response_id, item_pos, item.snippet.publishedAt AS raw,
       CASE WHEN regexp_full_match(item.snippet.publishedAt,
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN TRY_CAST(CASE WHEN regexp_matches(item.snippet.publishedAt, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                               THEN item.snippet.publishedAt ELSE item.snippet.publishedAt || 'Z' END AS TIMESTAMPTZ) END AS published
FROM c WHERE item IS NOT NULL
