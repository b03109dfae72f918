WITH e AS (
  SELECT channel_id,
         max(CASE WHEN updated_at = DATE '2024-03-25' THEN total_views END) AS total_views_start,
         max(CASE WHEN updated_at = DATE '2024-03-31' THEN total_views END) AS total_views_end,
         max(CASE WHEN updated_at = DATE '2024-03-25' THEN channel_subs END) AS channel_subs_start,
         max(CASE WHEN updated_at = DATE '2024-03-31' THEN channel_subs END) AS channel_subs_end
  FROM channel_info WHERE updated_at IN (DATE '2024-03-25', DATE '2024-03-31')
  GROUP BY channel_id)
SELECT channel_id, total_views_start, total_views_end, total_views_end - total_views_start AS views_difference,
       channel_subs_start, channel_subs_end, channel_subs_end - channel_subs_start AS subs_difference
FROM e
