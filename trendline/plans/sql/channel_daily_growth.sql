WITH daily AS (
  SELECT channel_id, updated_at, max(total_views) AS total_views, max(channel_subs) AS channel_subs
  FROM channel_info GROUP BY ALL),
p AS (
  SELECT *, lag(updated_at) OVER w AS prev_day, lag(total_views) OVER w AS pv, lag(channel_subs) OVER w AS ps
  FROM daily WINDOW w AS (PARTITION BY channel_id ORDER BY updated_at))
SELECT channel_id, updated_at, total_views, channel_subs, prev_day,
       CAST(updated_at - prev_day AS INTEGER) AS days_between,
       total_views - pv AS views_gain, channel_subs - ps AS subs_gain
FROM p
