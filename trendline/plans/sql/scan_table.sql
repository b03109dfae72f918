SELECT * FROM daily_top_videos
