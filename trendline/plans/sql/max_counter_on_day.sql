SELECT channel_id, updated_at, max(total_views) AS total_views, max(channel_subs) AS channel_subs,
       CAST(count(*) AS BIGINT) AS snapshots
FROM channel_info GROUP BY channel_id, updated_at
