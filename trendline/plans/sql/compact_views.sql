WITH v AS (SELECT DISTINCT video_views FROM daily_top_videos),
x AS (
  SELECT video_views, CAST(video_views AS DOUBLE) AS x0,
         CAST(video_views AS DOUBLE) / CAST(1000 AS DOUBLE) AS x1,
         CAST(video_views AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x2,
         CAST(video_views AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x3
  FROM v),
l AS (
  SELECT video_views, CASE WHEN abs(x0) < 1000 THEN x0 WHEN abs(x1) < 1000 THEN x1 WHEN abs(x2) < 1000 THEN x2 ELSE x3 END AS xs,
         CASE WHEN abs(x0) < 1000 THEN '' WHEN abs(x1) < 1000 THEN ' k' WHEN abs(x2) < 1000 THEN ' M' ELSE ' B' END AS unit
  FROM x)
SELECT video_views, CASE WHEN video_views IS NULL THEN NULL
                   WHEN xs = floor(xs) THEN CAST(CAST(xs AS BIGINT) AS VARCHAR) || unit
                   ELSE printf('%.1f', xs) || unit END AS label
FROM l
