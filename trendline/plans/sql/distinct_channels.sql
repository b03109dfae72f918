WITH h AS (SELECT DISTINCT channel_id FROM channel_info WHERE updated_at < DATE '2024-03-31'),
     c AS (SELECT DISTINCT channel_id FROM daily_top_videos WHERE video_captured_at = DATE '2024-03-31')
SELECT coalesce(h.channel_id, c.channel_id) AS channel_id,
       h.channel_id IS NOT NULL AS in_history, c.channel_id IS NOT NULL AS on_chart
FROM h FULL JOIN c ON h.channel_id = c.channel_id
