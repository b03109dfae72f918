WITH ident AS (
  SELECT DISTINCT channel_id, channel_name, channel_logo_url FROM channel_info
  WHERE channel_market = 'PL' AND updated_at <= DATE '2024-04-01'),
ends AS (
  SELECT channel_id,
         max(CASE WHEN updated_at = DATE '2024-03-31' THEN total_views END) AS ve,
         max(CASE WHEN updated_at = DATE '2024-03-25' THEN total_views END) AS vs,
         max(CASE WHEN updated_at = DATE '2024-03-31' THEN channel_subs END) AS se,
         max(CASE WHEN updated_at = DATE '2024-03-25' THEN channel_subs END) AS ss
  FROM channel_info GROUP BY channel_id),
cand AS (
  SELECT i.*, 'views' AS metric, e.ve - e.vs AS value FROM ident i LEFT JOIN ends e USING (channel_id)
  UNION ALL
  SELECT i.*, 'subs' AS metric, e.se - e.ss AS value FROM ident i LEFT JOIN ends e USING (channel_id)),
top AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, channel_id, channel_name, channel_logo_url) - 1 AS rank
  FROM cand QUALIFY rank < 5),
lvl AS (
  SELECT *, CAST(value AS DOUBLE) AS x0,
         CAST(value AS DOUBLE) / CAST(1000 AS DOUBLE) AS x1,
         CAST(value AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x2,
         CAST(value AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x3
  FROM top),
lvl2 AS (
  SELECT *, CASE WHEN abs(x0) < 1000 THEN x0 WHEN abs(x1) < 1000 THEN x1 WHEN abs(x2) < 1000 THEN x2 ELSE x3 END AS xs,
            CASE WHEN abs(x0) < 1000 THEN '' WHEN abs(x1) < 1000 THEN 'k' WHEN abs(x2) < 1000 THEN 'M' ELSE 'B' END AS unit
  FROM lvl)
SELECT metric, CAST(rank AS INTEGER) AS rank,
       array_to_string(list_filter(regexp_split_to_array(channel_name, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> ''), chr(10)) AS label,
       value,
       CASE WHEN value IS NULL THEN NULL
            WHEN xs = floor(xs) THEN CAST(CAST(xs AS BIGINT) AS VARCHAR) || unit
            ELSE printf('%.2f', xs) || unit END AS value_label,
       channel_logo_url,
       max(value) OVER (PARTITION BY metric) * CAST(1.15 AS DOUBLE) AS axis_max,
       CASE WHEN metric = 'views' THEN 'Najwyższy tygodniowy wzrost wyświetleń na Polskim YT (25.03.2024 - 01.04.2024)'
            ELSE 'Najwyższy tygodniowy wzrost subskrybentów na Polskim YT (25.03.2024 - 01.04.2024)' END AS caption
FROM lvl2
