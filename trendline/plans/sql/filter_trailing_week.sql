SELECT * FROM daily_top_videos
WHERE video_captured_at BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
