WITH fetches AS (
  SELECT * FROM chart_responses c
  WHERE region = 'PL'
    AND response_id = (SELECT min(d.response_id) FROM chart_responses d
                       WHERE d.region = 'PL' AND d.capture_date = c.capture_date AND d.etag = c.etag)),
elements AS (
  SELECT response_id, unnest(generate_series(1, len(items))) AS item_pos, unnest(items) AS item
  FROM fetches),
present AS (SELECT * FROM elements WHERE item IS NOT NULL)
SELECT 'chart' AS source, response_id, CAST(item_pos AS INTEGER) AS item_pos, 'default_language' AS field, '' AS value
FROM present WHERE item.snippet.defaultLanguage IS NULL
UNION ALL
SELECT 'chart', response_id, CAST(item_pos AS INTEGER), 'default_audio_language', ''
FROM present WHERE item.snippet.defaultAudioLanguage IS NULL
UNION ALL
SELECT 'chart', response_id, CAST(item_pos AS INTEGER), 'video_likes', '0'
FROM present WHERE item.statistics.likeCount IS NULL
UNION ALL
SELECT 'chart', response_id, CAST(item_pos AS INTEGER), 'video_comments', '0'
FROM present WHERE item.statistics.commentCount IS NULL
UNION ALL
SELECT 'channel', response_id, 1, 'channel_market', 'None'
FROM channel_responses WHERE items[1] IS NOT NULL AND items[1].snippet.country IS NULL
