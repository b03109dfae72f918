WITH matched AS (
  SELECT v.video_captured_at AS d, c.category_name
  FROM daily_top_videos v JOIN video_categories c ON v.video_category_id = c.category_id),
weekly AS (
  SELECT d - CAST(dayofweek(d) AS INTEGER) AS week, category_name, count(*) AS n
  FROM matched GROUP BY ALL),
tw AS (SELECT week + 7 AS as_of, category_name, n FROM weekly),
lw AS (SELECT week + 14 AS as_of, category_name, n FROM weekly),
j AS (
  SELECT coalesce(tw.as_of, lw.as_of) AS as_of, coalesce(tw.category_name, lw.category_name) AS category_name,
         CAST(coalesce(tw.n, 0) AS BIGINT) AS this_week, CAST(coalesce(lw.n, 0) AS BIGINT) AS last_week
  FROM tw FULL OUTER JOIN lw ON tw.as_of = lw.as_of AND tw.category_name = lw.category_name)
SELECT CAST(as_of AS DATE) AS as_of, category_name, this_week, last_week, this_week - last_week AS change,
       CASE WHEN last_week = 0 THEN NULL ELSE CAST(this_week - last_week AS DOUBLE) / last_week END AS growth
FROM j
