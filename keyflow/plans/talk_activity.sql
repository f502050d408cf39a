-- Activity in each live talk's hour: posts, 'bdxio' posts, distinct authors, retweets.
WITH p AS (
  SELECT json_extract_string(v, '$.CreatedAt')::BIGINT AS c, json_extract_string(v, '$.Text') AS t,
         json_extract_string(v, '$.User.Id')::BIGINT AS uid,
         coalesce(json_extract_string(v, '$.Retweet')::BOOLEAN, false) AS rt
  FROM (SELECT decode(value) AS v FROM post_log)
), h AS (
  SELECT (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS hour_key, count(*) AS n_posts,
         count(*) FILTER (WHERE contains(lower(t), 'bdxio')) AS n_keyword_posts,
         count(DISTINCT uid) AS n_authors, count(*) FILTER (WHERE rt) AS n_retweets
  FROM p WHERE c IS NOT NULL GROUP BY 1
), s AS (
  SELECT decode(key) AS key, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
         row_number() OVER (PARTITION BY decode(key) ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn
  FROM schedule_log
), cur AS (SELECT key, value FROM s WHERE rn = 1 AND value IS NOT NULL)
SELECT cur.key, cur.value AS talk, n_posts, n_keyword_posts, n_authors, n_retweets
FROM h JOIN cur ON h.hour_key = cur.key
