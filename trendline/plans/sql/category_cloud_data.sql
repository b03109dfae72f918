WITH weekly AS (
  SELECT c.category_name, count(*) AS occurrences
  FROM daily_top_videos v JOIN video_categories c ON v.video_category_id = c.category_id
  WHERE v.video_captured_at BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
  GROUP BY c.category_name),
labels AS (
  SELECT replace(category_name, '_', ' ') AS label, CAST(min(occurrences) AS BIGINT) AS occurrences
  FROM weekly GROUP BY 1)
SELECT label, occurrences,
       CAST(occurrences AS DOUBLE) / max(occurrences) OVER () AS weight,
       'Najpopularniejsze kategorie na Polskim YT w tym tygodniu' AS caption
FROM labels
