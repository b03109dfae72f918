WITH members AS (
  SELECT DISTINCT channel_id FROM channel_info
  WHERE channel_market = 'PL' AND updated_at <= DATE '2024-04-01'),
ends AS (
  SELECT channel_id,
         max(CASE WHEN updated_at = DATE '2024-03-31' THEN channel_subs END) AS e,
         max(CASE WHEN updated_at = DATE '2024-03-25' THEN channel_subs END) AS s
  FROM channel_info GROUP BY channel_id)
SELECT m.channel_id, e.s AS start_subs, e.e AS end_subs,
       CASE WHEN e.s = 0 THEN NULL ELSE CAST((e.e - e.s) * 100 AS DOUBLE) / e.s END AS percent
FROM members m LEFT JOIN ends e USING (channel_id)
