-- Per creation hour: posts, posts that reached the log more than an hour late, largest delay.
WITH p AS (
  SELECT json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c, epoch_us("timestamp") // 1000 AS t
  FROM post_log
)
SELECT (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS hour_key, count(*) AS n_posts,
       count(*) FILTER (WHERE t - c > 3600000) AS n_late, max(t - c) AS max_delay_ms
FROM p WHERE c IS NOT NULL GROUP BY 1
