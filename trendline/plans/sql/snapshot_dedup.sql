SELECT video_id, video_captured_at, video_views, CAST(rows_seen AS BIGINT) AS rows_seen, channel_id,
       video_category_id, video_title, video_likes, video_comments, default_audio_language
FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, video_captured_at
              ORDER BY video_views DESC, video_likes DESC NULLS LAST, video_title,
                       channel_id NULLS FIRST, video_category_id NULLS FIRST, video_comments NULLS FIRST, default_audio_language NULLS FIRST) AS rn,
            count(*) OVER (PARTITION BY video_id, video_captured_at) AS rows_seen
  FROM daily_top_videos)
WHERE rn = 1
