-- Posts per UTC hour of their creation time.
WITH p AS (SELECT json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c FROM post_log)
SELECT (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS hour_key, count(*) AS n_posts
FROM p WHERE c IS NOT NULL GROUP BY 1
