WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_captured_at, video_id
                                 ORDER BY video_views DESC, video_likes DESC NULLS LAST, video_title,
                                          channel_id NULLS FIRST, video_category_id NULLS FIRST, video_comments NULLS FIRST, video_duration NULLS FIRST) AS rn
    FROM daily_top_videos) WHERE rn = 1)
SELECT b.video_captured_at, b.video_id,
       CAST(row_number() OVER (PARTITION BY b.video_captured_at ORDER BY b.video_views DESC, b.video_id) AS INTEGER) AS views_rank,
       b.video_title, b.channel_id, c.category_name, b.video_views, b.video_likes, b.video_comments,
       b.video_duration,
       CASE WHEN b.video_likes IS NULL OR b.video_views = 0 THEN NULL
            ELSE CAST(b.video_likes AS DOUBLE) / b.video_views END AS like_rate
FROM best b LEFT JOIN video_categories c ON b.video_category_id = c.category_id
