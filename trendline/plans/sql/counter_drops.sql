WITH daily AS (
  SELECT channel_id, updated_at, max(total_views) AS total_views, min(channel_name) AS channel_name
  FROM channel_info GROUP BY ALL),
p AS (
  SELECT *, lag(total_views) OVER (PARTITION BY channel_id ORDER BY updated_at) AS pv FROM daily)
SELECT channel_id, updated_at, channel_name, total_views - pv AS views_gain,
       CASE WHEN pv = 0 THEN NULL ELSE CAST(-(total_views - pv) AS DOUBLE) / pv END AS drop_share
FROM p WHERE total_views - pv < 0
