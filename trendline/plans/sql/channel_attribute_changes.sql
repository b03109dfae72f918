WITH per_day AS (
  SELECT channel_id, updated_at,
         list_sort(list_distinct(list(channel_market)), 'ASC', 'NULLS FIRST') AS m0,
         bool_or(channel_market IS NULL) AS mn,
         list_sort(list_distinct(list(channel_logo_url)), 'ASC', 'NULLS FIRST') AS l0,
         bool_or(channel_logo_url IS NULL) AS ln
  FROM channel_info GROUP BY ALL),
sets AS (
  SELECT channel_id, updated_at,
         CASE WHEN mn THEN list_concat([NULL::VARCHAR], list_filter(m0, lambda x: x IS NOT NULL)) ELSE list_filter(m0, lambda x: x IS NOT NULL) END AS market,
         CASE WHEN ln THEN list_concat([NULL::VARCHAR], list_filter(l0, lambda x: x IS NOT NULL)) ELSE list_filter(l0, lambda x: x IS NOT NULL) END AS logo
  FROM per_day),
p AS (
  SELECT *, lag(updated_at) OVER w AS prev_day, lag(market) OVER w AS pm, lag(logo) OVER w AS pl
  FROM sets WINDOW w AS (PARTITION BY channel_id ORDER BY updated_at))
SELECT channel_id, updated_at, 'market' AS attribute, pm AS old_values, market AS new_values
FROM p WHERE prev_day IS NOT NULL AND CAST(to_json(pm) AS VARCHAR) <> CAST(to_json(market) AS VARCHAR)
UNION ALL
SELECT channel_id, updated_at, 'logo' AS attribute, pl AS old_values, logo AS new_values
FROM p WHERE prev_day IS NOT NULL AND CAST(to_json(pl) AS VARCHAR) <> CAST(to_json(logo) AS VARCHAR)
