WITH r AS (
  SELECT 'chart' AS source, capture_date, CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - capture_date AS INTEGER) AS delay,
         items IS NULL OR len(items) = 0 AS empty FROM chart_responses
  UNION ALL
  SELECT 'channel', capture_date, CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - capture_date AS INTEGER),
         items IS NULL OR len(items) = 0 FROM channel_responses)
SELECT source, capture_date, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS late,
       CAST(greatest(max(delay), 0) AS INTEGER) AS max_delay_days,
       CAST(count(*) FILTER (WHERE empty) AS BIGINT) AS empty
FROM r GROUP BY ALL
