-- Records carrying each unordered pair of distinct tags.
WITH p AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(json_extract_string(decode(value), '$.HashtagEntities[*].Text'), lambda x: x IS NOT NULL)) AS tags
  FROM post_log
), t AS (SELECT rid, unnest(tags) AS tag FROM p)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2
