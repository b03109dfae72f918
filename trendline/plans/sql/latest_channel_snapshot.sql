WITH upto AS (SELECT * FROM channel_info WHERE updated_at <= DATE '2024-04-01'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id
    ORDER BY updated_at DESC, total_views DESC, channel_subs DESC, channel_name,
             channel_logo_url NULLS FIRST, channel_market NULLS FIRST, channel_videos NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY channel_id) AS snapshots
  FROM upto)
SELECT channel_id, updated_at, channel_name, channel_logo_url, channel_market, total_views,
       channel_subs, channel_videos, CAST(snapshots AS BIGINT) AS snapshots
FROM ranked WHERE rn = 1
