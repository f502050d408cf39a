-- Posts carrying each tag per creation hour, dense-ranked within the hour.
WITH p AS (
  SELECT json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c,
         json_extract_string(decode(value), '$.HashtagEntities[*].Text') AS tags
  FROM post_log
), t AS (
  SELECT (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS hour_key,
         unnest(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS tag
  FROM p WHERE c IS NOT NULL
)
SELECT hour_key, tag, count(*) AS n_posts,
       CAST(dense_rank() OVER (PARTITION BY hour_key ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM t GROUP BY 1, 2
