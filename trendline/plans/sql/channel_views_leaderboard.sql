WITH daily AS (
  SELECT updated_at, channel_id, max(total_views) AS total_views, min(channel_name) AS channel_name
  FROM channel_info WHERE channel_market = 'PL' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY updated_at ORDER BY total_views DESC, channel_id) AS position
  FROM daily)
SELECT r.updated_at, r.channel_id, r.channel_name, r.total_views, CAST(r.position AS INTEGER) AS position,
       CAST(p.position - r.position AS INTEGER) AS position_change
FROM ranked r LEFT JOIN ranked p ON p.channel_id = r.channel_id AND p.updated_at = r.updated_at - 1
