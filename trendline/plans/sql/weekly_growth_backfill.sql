WITH b AS (SELECT min(updated_at) AS lo, max(updated_at) AS hi FROM channel_info),
sundays AS (
  SELECT CAST(d AS DATE) AS as_of
  FROM b, generate_series(CAST(lo + 7 AS TIMESTAMP), CAST(hi + 1 AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE dayofweek(d) = 0),
ident AS (
  SELECT DISTINCT s.as_of, c.channel_id, c.channel_name, c.channel_logo_url
  FROM sundays s JOIN channel_info c ON c.channel_market = 'PL' AND c.updated_at <= s.as_of),
ends AS (
  SELECT s.as_of, c.channel_id,
         max(CASE WHEN c.updated_at = s.as_of - 1 THEN c.total_views END) AS ve,
         max(CASE WHEN c.updated_at = s.as_of - 7 THEN c.total_views END) AS vs,
         max(CASE WHEN c.updated_at = s.as_of - 1 THEN c.channel_subs END) AS se,
         max(CASE WHEN c.updated_at = s.as_of - 7 THEN c.channel_subs END) AS ss
  FROM sundays s JOIN channel_info c ON c.updated_at = s.as_of - 1 OR c.updated_at = s.as_of - 7
  GROUP BY ALL),
cand AS (
  SELECT i.as_of, 'views' AS metric, i.channel_id, i.channel_name, i.channel_logo_url, e.ve - e.vs AS difference
  FROM ident i LEFT JOIN ends e USING (as_of, channel_id)
  UNION ALL
  SELECT i.as_of, 'subs' AS metric, i.channel_id, i.channel_name, i.channel_logo_url, e.se - e.ss AS difference
  FROM ident i LEFT JOIN ends e USING (as_of, channel_id)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, metric
                               ORDER BY difference DESC NULLS LAST, channel_id, channel_name, channel_logo_url) AS rank
  FROM cand)
SELECT as_of, metric, CAST(rank AS INTEGER) AS rank, channel_id, channel_name, channel_logo_url, difference
FROM r WHERE rank <= 5
