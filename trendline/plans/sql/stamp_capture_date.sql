SELECT 'chart' AS source, response_id, fetched_at, capture_date AS stamped_day,
       CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day,
       CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - capture_date AS INTEGER) AS days_after
FROM chart_responses
UNION ALL
SELECT 'channel', response_id, fetched_at, capture_date,
       CAST(fetched_at AT TIME ZONE 'UTC' AS DATE),
       CAST(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - capture_date AS INTEGER)
FROM channel_responses
