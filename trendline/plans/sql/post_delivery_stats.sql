SELECT report, as_of, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status_code = 201) AS BIGINT) AS accepted,
       CAST(count(*) - count(*) FILTER (WHERE status_code = 201) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status_code IS NULL) AS BIGINT) AS timeouts,
       CAST(count(*) FILTER (WHERE status_code = 429) AS BIGINT) AS rate_limited,
       CAST(count(DISTINCT CASE WHEN status_code = 201 THEN video_id END) AS BIGINT) AS videos_posted
FROM post_receipts GROUP BY report, as_of
