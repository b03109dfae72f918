WITH vf AS (SELECT *, count(*) AS n FROM daily_top_videos GROUP BY ALL),
vk AS (SELECT video_captured_at AS day, video_id AS id, sum(n) AS r, count(*) AS dr FROM vf GROUP BY ALL),
cf AS (SELECT *, count(*) AS n FROM channel_info GROUP BY ALL),
ck AS (SELECT updated_at AS day, channel_id AS id, sum(n) AS r, count(*) AS dr FROM cf GROUP BY ALL),
k AS (SELECT 'videos' AS table_name, * FROM vk UNION ALL SELECT 'channels' AS table_name, * FROM ck)
SELECT table_name, day, CAST(sum(r) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(sum(r) - sum(dr) AS BIGINT) AS exact_duplicates,
       CAST(count(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys
FROM k GROUP BY table_name, day
