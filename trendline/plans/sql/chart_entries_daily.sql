WITH d AS (
  SELECT video_id, video_captured_at, count(*) AS n FROM daily_top_videos GROUP BY ALL),
f AS (SELECT video_id, min(video_captured_at) AS first_day FROM d GROUP BY video_id),
x AS (
  SELECT d.*, f.first_day,
         EXISTS (SELECT 1 FROM d p WHERE p.video_id = d.video_id AND p.video_captured_at = d.video_captured_at - 1) AS on_prev
  FROM d JOIN f USING (video_id))
SELECT video_captured_at, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS videos,
       CAST(count(*) FILTER (WHERE first_day = video_captured_at) AS BIGINT) AS new_entries,
       CAST(count(*) FILTER (WHERE on_prev) AS BIGINT) AS stayed,
       CAST(count(*) FILTER (WHERE first_day < video_captured_at AND NOT on_prev) AS BIGINT) AS returned
FROM x GROUP BY video_captured_at
