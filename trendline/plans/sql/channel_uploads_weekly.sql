WITH daily AS (
  SELECT channel_id, updated_at, max(channel_videos) AS v,
         updated_at - CAST(dayofweek(updated_at) AS INTEGER) AS week_start
  FROM channel_info GROUP BY channel_id, updated_at),
w AS (
  SELECT channel_id, week_start, arg_min(v, updated_at) AS first_count, arg_max(v, updated_at) AS last_count,
         count(*) AS snapshot_days
  FROM daily GROUP BY ALL)
SELECT channel_id, CAST(week_start AS DATE) AS week_start, first_count, last_count,
       last_count - first_count AS uploads, CAST(snapshot_days AS INTEGER) AS snapshot_days
FROM w
