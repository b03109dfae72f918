WITH days AS (SELECT channel_id, updated_at AS d, max(total_views) AS v, max(channel_subs) AS s FROM channel_info GROUP BY ALL),
every AS (SELECT channel_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY channel_id),
ends AS (
  SELECT e.channel_id, e.day, max(d.d) FILTER (d.d <= e.day) AS a, min(d.d) FILTER (d.d >= e.day) AS b
  FROM every e JOIN days d USING (channel_id) GROUP BY ALL)
SELECT e.channel_id, e.day,
       CAST(x.v AS DOUBLE) + CASE WHEN a < b THEN (y.v - x.v) * ((e.day - a) / (b - a)) ELSE 0 END AS total_views,
       CAST(x.s AS DOUBLE) + CASE WHEN a < b THEN (y.s - x.s) * ((e.day - a) / (b - a)) ELSE 0 END AS channel_subs, a = b AS measured
FROM ends e JOIN days x ON x.channel_id = e.channel_id AND x.d = a JOIN days y ON y.channel_id = e.channel_id AND y.d = b
