SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, category_name) AS INTEGER) AS rank,
       category_name, occurrences
FROM (SELECT c.category_name, CAST(count(*) AS BIGINT) AS occurrences
      FROM daily_top_videos v JOIN video_categories c ON v.video_category_id = c.category_id
      WHERE v.video_captured_at BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
      GROUP BY c.category_name) t
