-- Each post record with CreatedAt, and its UTC hour key.
WITH p AS (SELECT topic, "partition", "offset", json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c FROM post_log)
SELECT topic, "partition", "offset", c AS created_at_ms, (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS hour_key
FROM p WHERE c IS NOT NULL
