SELECT v.video_id, v.channel_id, v.video_category_id, c.category_name, v.video_title, v.video_views,
       v.video_captured_at, ci.channel_name, ci.kind AS channel_kind, ci.total_views,
       ci.channel_market, ci.updated_at
FROM daily_top_videos v
LEFT JOIN video_categories c ON v.video_category_id = c.category_id
LEFT JOIN channel_info ci ON ci.channel_id = v.channel_id
WHERE v.video_captured_at = DATE '2024-03-31' AND v.default_audio_language = 'pl'
