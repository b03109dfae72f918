WITH pairs AS (
  SELECT video_captured_at, channel_id, count(DISTINCT video_id) AS videos FROM daily_top_videos GROUP BY ALL)
SELECT p.video_captured_at, p.channel_id, CAST(p.videos AS BIGINT) AS videos,
       EXISTS (SELECT 1 FROM channel_info c WHERE c.channel_id = p.channel_id) AS ever_snapshotted
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM channel_info c WHERE c.channel_id = p.channel_id AND c.updated_at = p.video_captured_at)
