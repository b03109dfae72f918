WITH d AS (SELECT * FROM post_receipts WHERE report = 'daily_top' AND video_id IS NOT NULL),
g AS (
  SELECT as_of, video_id, count(*) AS attempts, bool_or(coalesce(status_code = 201, false)) AS ok
  FROM d GROUP BY ALL),
l AS (
  SELECT as_of, video_id, status_code, error,
         row_number() OVER (PARTITION BY as_of, video_id ORDER BY attempted_at DESC, receipt_id DESC) AS rn
  FROM d)
SELECT g.as_of, g.video_id, CAST(g.attempts AS BIGINT) AS attempts, l.status_code AS last_status, l.error AS last_error
FROM g JOIN l ON g.as_of = l.as_of AND g.video_id = l.video_id AND l.rn = 1
WHERE NOT g.ok
