WITH cand AS (
  SELECT v.video_captured_at, v.video_id, v.channel_id, v.video_title, v.video_views, c.category_name
  FROM daily_top_videos v JOIN video_categories c ON v.video_category_id = c.category_id
  WHERE v.default_audio_language = 'pl'),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_captured_at, category_name
                                 ORDER BY video_views DESC, video_id, video_title, channel_id) AS rn
    FROM cand) WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_captured_at
                               ORDER BY video_views DESC, video_id, category_name) AS day_rank
  FROM best),
named AS (
  SELECT r.video_captured_at, r.category_name, r.day_rank, r.video_id, r.video_title, r.video_views,
         (SELECT ci.channel_name FROM channel_info ci
          WHERE ci.channel_id = r.channel_id AND ci.updated_at <= r.video_captured_at + 1
          ORDER BY ci.updated_at DESC, ci.channel_name LIMIT 1) AS channel_name
  FROM ranked r)
SELECT video_captured_at, category_name, CAST(day_rank AS INTEGER) AS day_rank, video_id,
       video_title, video_views, channel_name
FROM named
