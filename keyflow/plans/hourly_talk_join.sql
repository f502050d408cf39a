-- Hourly 'bdxio' post counts joined one-to-one with the current schedule.
WITH p AS (
  SELECT json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c,
         json_extract_string(decode(value), '$.Text') AS t
  FROM post_log
), hourly AS (
  SELECT (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS hour_key, count(*) AS n_posts
  FROM p WHERE c IS NOT NULL AND contains(lower(t), 'bdxio') GROUP BY 1
), s AS (
  SELECT decode(key) AS key, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
         row_number() OVER (PARTITION BY decode(key)
                            ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn
  FROM schedule_log
), cur AS (SELECT key, value FROM s WHERE rn = 1 AND value IS NOT NULL)
SELECT cur.key, hourly.n_posts, cur.value AS talk
FROM hourly JOIN cur ON hourly.hour_key = cur.key
