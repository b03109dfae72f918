-- Round numbers of views and subscribers that each channel passed after its first day.
WITH daily AS (
    SELECT channel_id, updated_at AS day, max(total_views) AS views, max(channel_subs) AS subs, min(channel_name) AS channel_name
    FROM channel_info GROUP BY ALL),
counters AS (
    SELECT channel_id, 'views' AS metric, day, views AS value, channel_name FROM daily WHERE views > 0
    UNION ALL
    SELECT channel_id, 'subs', day, subs, channel_name FROM daily WHERE subs > 0),
numbers AS (
    SELECT digit * CAST(10 ** zeros AS BIGINT) AS milestone FROM range(1, 10) d(digit), range(4, 19) z(zeros)),
firsts AS (SELECT channel_id, metric, min(day) AS first_day FROM counters GROUP BY ALL),
reached AS (
    SELECT channel_id, metric, milestone, min(day) AS passed_on
    FROM counters JOIN numbers ON value >= milestone GROUP BY ALL)
SELECT r.channel_id, r.metric, r.milestone, r.passed_on, c.value, c.channel_name
FROM reached r
JOIN firsts f USING (channel_id, metric)
JOIN counters c ON c.channel_id = r.channel_id AND c.metric = r.metric AND c.day = r.passed_on
WHERE r.passed_on > f.first_day
