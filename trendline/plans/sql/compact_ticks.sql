WITH v AS (SELECT DISTINCT total_views FROM channel_info),
x AS (
  SELECT total_views, CAST(total_views AS DOUBLE) AS x0,
         CAST(total_views AS DOUBLE) / CAST(1000 AS DOUBLE) AS x1,
         CAST(total_views AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x2,
         CAST(total_views AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x3
  FROM v),
l AS (
  SELECT total_views, CASE WHEN abs(x0) < 1000 THEN x0 WHEN abs(x1) < 1000 THEN x1 WHEN abs(x2) < 1000 THEN x2 ELSE x3 END AS xs,
         CASE WHEN abs(x0) < 1000 THEN '' WHEN abs(x1) < 1000 THEN 'k' WHEN abs(x2) < 1000 THEN 'M' ELSE 'B' END AS unit
  FROM x)
SELECT total_views, CASE WHEN total_views IS NULL THEN NULL
                   WHEN xs = floor(xs) THEN CAST(CAST(xs AS BIGINT) AS VARCHAR) || unit
                   ELSE printf('%.2f', xs) || unit END AS label
FROM l
