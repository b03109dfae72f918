WITH each AS (SELECT video_id, min(video_published) AS published, max(video_views) AS peak FROM daily_top_videos GROUP BY video_id),
placed AS (SELECT timezone('Europe/Warsaw', CAST(published AS TIMESTAMPTZ)) AS t, peak FROM each)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS videos,
       CAST(median(peak) AS DOUBLE) AS median_peak_views
FROM placed GROUP BY ALL
