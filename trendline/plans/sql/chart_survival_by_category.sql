WITH days AS (SELECT video_id, video_captured_at AS d, min(video_category_id) AS id FROM daily_top_videos GROUP BY ALL),
streaks AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY video_id ORDER BY d) AS INTEGER) AS streak FROM days),
runs AS (SELECT count(*) AS n, max(d) AS last_day, arg_min(id, d) AS id FROM streaks GROUP BY video_id, streak),
named AS (
  SELECT coalesce(category_name, 'unknown') AS category_name, n, last_day < (SELECT max(d) FROM days) AS over
  FROM runs LEFT JOIN video_categories ON category_id = id),
numbers AS (SELECT category_name, unnest(generate_series(1, max(n))) AS day_number FROM named GROUP BY category_name),
counted AS (
  SELECT category_name, day_number, count(*) AS at_risk, count(*) FILTER (n = day_number AND over) AS ended
  FROM numbers JOIN named USING (category_name) WHERE n >= day_number GROUP BY ALL)
SELECT category_name, CAST(day_number AS INTEGER) AS day_number, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY category_name ORDER BY day_number) AS survival
FROM counted
