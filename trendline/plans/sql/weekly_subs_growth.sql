WITH ident AS (
  SELECT DISTINCT channel_id, channel_name, channel_logo_url FROM channel_info
  WHERE channel_market = 'PL' AND updated_at <= DATE '2024-04-01'),
ends AS (
  SELECT channel_id,
         max(CASE WHEN updated_at = DATE '2024-03-31' THEN channel_subs END) AS e,
         max(CASE WHEN updated_at = DATE '2024-03-25' THEN channel_subs END) AS s
  FROM channel_info GROUP BY channel_id),
cand AS (
  SELECT i.*, e.e - e.s AS subs_difference FROM ident i LEFT JOIN ends e USING (channel_id))
SELECT CAST(row_number() OVER (ORDER BY subs_difference DESC NULLS LAST, channel_id, channel_name, channel_logo_url) AS INTEGER) AS rank,
       channel_id, channel_name, channel_logo_url, subs_difference
FROM cand
ORDER BY subs_difference DESC NULLS LAST, channel_id, channel_name, channel_logo_url
LIMIT 5
