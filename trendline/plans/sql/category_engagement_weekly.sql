WITH dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, video_captured_at
              ORDER BY video_views DESC, video_likes DESC NULLS LAST, video_title,
                       channel_id NULLS FIRST, video_category_id NULLS FIRST, video_comments NULLS FIRST) AS rn
    FROM daily_top_videos) WHERE rn = 1),
r AS (
  SELECT d.*, c.category_name, d.video_captured_at - CAST(dayofweek(d.video_captured_at) AS INTEGER) AS week_start
  FROM dedup d JOIN video_categories c ON d.video_category_id = c.category_id),
a AS (
  SELECT week_start, category_name, count(DISTINCT video_id) AS videos,
         sum(video_likes) FILTER (WHERE video_likes IS NOT NULL) AS likes,
         sum(video_views) FILTER (WHERE video_likes IS NOT NULL) AS liked_views,
         sum(video_comments) AS comments, sum(video_views) AS views
  FROM r GROUP BY ALL)
SELECT CAST(week_start AS DATE) AS week_start, category_name, CAST(videos AS BIGINT) AS videos,
       CASE WHEN liked_views = 0 OR liked_views IS NULL THEN NULL ELSE CAST(likes AS DOUBLE) / CAST(liked_views AS DOUBLE) END AS like_rate,
       CASE WHEN views = 0 OR views IS NULL THEN NULL ELSE CAST(comments AS DOUBLE) / CAST(views AS DOUBLE) END AS comment_rate
FROM a
