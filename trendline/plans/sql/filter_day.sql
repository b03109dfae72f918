SELECT * FROM daily_top_videos WHERE video_captured_at = DATE '2024-03-31'
