WITH bounds AS (
  SELECT min(video_captured_at) + 7 AS lo, max(video_captured_at) + 1 AS hi FROM daily_top_videos),
run_dates AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
matched AS (
  SELECT v.video_captured_at, c.category_name
  FROM daily_top_videos v JOIN video_categories c ON v.video_category_id = c.category_id),
weekly AS (
  SELECT r.as_of, m.category_name, CAST(count(*) AS BIGINT) AS occurrences
  FROM run_dates r JOIN matched m
    ON m.video_captured_at BETWEEN r.as_of - 7 AND r.as_of - 1
  GROUP BY ALL)
SELECT as_of,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY occurrences DESC, category_name) AS INTEGER) AS rank,
       category_name, occurrences
FROM weekly
