-- The three most used tags in each live talk's hour, ties by tag.
WITH p AS (
  SELECT json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c,
         json_extract_string(decode(value), '$.HashtagEntities[*].Text') AS tags
  FROM post_log
), t AS (
  SELECT (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS hour_key,
         unnest(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS tag
  FROM p WHERE c IS NOT NULL
), n AS (SELECT hour_key, tag, count(*) AS n_posts FROM t GROUP BY 1, 2),
s AS (
  SELECT decode(key) AS key, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
         row_number() OVER (PARTITION BY decode(key) ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn
  FROM schedule_log
), cur AS (SELECT key, value FROM s WHERE rn = 1 AND value IS NOT NULL),
r AS (
  SELECT cur.key, cur.value AS talk, n.tag, n.n_posts,
         CAST(row_number() OVER (PARTITION BY cur.key ORDER BY n.n_posts DESC, n.tag) AS INTEGER) AS rank
  FROM n JOIN cur ON n.hour_key = cur.key
)
SELECT * FROM r WHERE rank <= 3
