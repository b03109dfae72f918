WITH cand AS (
  SELECT v.video_id, v.channel_id, v.video_title, v.video_views, c.category_name
  FROM daily_top_videos v JOIN video_categories c ON v.video_category_id = c.category_id
  WHERE v.video_captured_at = DATE '2024-03-31' AND v.default_audio_language = 'pl'),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY category_name
                                 ORDER BY video_views DESC, video_id, video_title, channel_id) AS rn
    FROM cand) WHERE rn = 1),
failed AS (
  SELECT DISTINCT video_id FROM post_receipts
  WHERE report = 'daily_top' AND as_of = DATE '2024-04-01'
    AND (status_code IS NULL OR status_code <> 201) AND video_id IS NOT NULL),
kept AS (
  SELECT * FROM best WHERE video_id NOT IN (SELECT video_id FROM failed)),
top6 AS (
  SELECT *, row_number() OVER (ORDER BY video_views DESC, video_id, category_name) AS rank
  FROM kept QUALIFY rank <= 6),
names AS (
  SELECT channel_id, channel_name FROM (
    SELECT channel_id, channel_name,
           row_number() OVER (PARTITION BY channel_id ORDER BY updated_at DESC, channel_name) AS rn
    FROM channel_info WHERE updated_at <= DATE '2024-04-01'
      AND channel_id IN (SELECT channel_id FROM top6)) WHERE rn = 1),
fmt AS (
  SELECT t.*, n.channel_name,
         CAST(t.video_views AS DOUBLE) AS x0,
         CAST(t.video_views AS DOUBLE) / CAST(1000 AS DOUBLE) AS x1,
         CAST(t.video_views AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x2,
         CAST(t.video_views AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) / CAST(1000 AS DOUBLE) AS x3
  FROM top6 t LEFT JOIN names n USING (channel_id)),
lvl AS (
  SELECT *, CASE WHEN abs(x0) < 1000 THEN x0 WHEN abs(x1) < 1000 THEN x1 WHEN abs(x2) < 1000 THEN x2 ELSE x3 END AS xs,
            CASE WHEN abs(x0) < 1000 THEN '' WHEN abs(x1) < 1000 THEN ' k' WHEN abs(x2) < 1000 THEN ' M' ELSE ' B' END AS unit
  FROM fmt)
SELECT CAST(rank AS INTEGER) AS rank, category_name, video_id, video_title, video_views, channel_name,
       chr(10) || '#YT_DAILY_TOP w kategorii #' || replace(replace(category_name, ' ', '_'), '&', 'and')
       || chr(10) || 'Film: ' || translate(translate(video_title, 'ąćęłńóśźż', 'acelnoszz'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789', '𝗔𝗕𝗖𝗗𝗘𝗙𝗚𝗛𝗜𝗝𝗞𝗟𝗠𝗡𝗢𝗣𝗤𝗥𝗦𝗧𝗨𝗩𝗪𝗫𝗬𝗭𝗮𝗯𝗰𝗱𝗲𝗳𝗴𝗵𝗶𝗷𝗸𝗹𝗺𝗻𝗼𝗽𝗾𝗿𝘀𝘁𝘂𝘃𝘄𝘅𝘆𝘇𝟬𝟭𝟮𝟯𝟰𝟱𝟲𝟳𝟴𝟵')
       || chr(10) || 'Views: ' || (CASE WHEN xs = floor(xs) THEN CAST(CAST(xs AS BIGINT) AS VARCHAR) ELSE printf('%.1f', xs) END) || unit
       || chr(10) || '#youtube #top' || coalesce(' #' || replace(channel_name, ' ', '_'), '')
       || chr(10) || 'https://www.youtube.com/watch?v=' || video_id || chr(10) || '        ' AS text
FROM lvl
