WITH ordered AS (
  SELECT channel_id, updated_at, channel_name,
         row_number() OVER (PARTITION BY channel_id ORDER BY updated_at, channel_name) AS pos
  FROM channel_info),
flagged AS (
  SELECT *, CASE WHEN lag(channel_name) OVER (PARTITION BY channel_id ORDER BY pos) = channel_name
                 THEN 0 ELSE 1 END AS new_run
  FROM ordered),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY channel_id ORDER BY pos) AS run FROM flagged),
g AS (
  SELECT channel_id, run, min(updated_at) AS valid_from, any_value(channel_name) AS channel_name,
         count(*) AS snapshot_rows
  FROM runs GROUP BY channel_id, run)
SELECT channel_id, valid_from, channel_name,
       lead(valid_from) OVER (PARTITION BY channel_id ORDER BY run) AS valid_to,
       lead(valid_from) OVER (PARTITION BY channel_id ORDER BY run) IS NULL AS is_current,
       CAST(snapshot_rows AS BIGINT) AS snapshot_rows
FROM g
