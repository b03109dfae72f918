WITH d AS (
  SELECT v.video_captured_at, c.category_name, CAST(count(*) AS BIGINT) AS appearances
  FROM daily_top_videos v JOIN video_categories c ON v.video_category_id = c.category_id
  GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY video_captured_at
                                    ORDER BY appearances DESC, category_name) AS INTEGER) AS day_rank
  FROM d)
SELECT r.video_captured_at, r.category_name, r.appearances, r.day_rank, p.day_rank AS prev_rank,
       CAST(p.day_rank - r.day_rank AS INTEGER) AS climb
FROM r LEFT JOIN r p
  ON p.category_name = r.category_name AND p.video_captured_at = r.video_captured_at - INTERVAL 1 DAY
