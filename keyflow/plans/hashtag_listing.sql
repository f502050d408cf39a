-- All hashtag sets, positioned by set size descending, then name.
SELECT CAST(row_number() OVER (ORDER BY n_hashtags DESC, user_name) AS INTEGER) AS position,
       user_name, hashtags, n_hashtags
FROM (
WITH t AS (
  SELECT json_extract_string(decode(value), '$.User.Name') AS user_name,
         unnest(json_extract_string(decode(value), '$.HashtagEntities[*].Text')) AS tag
  FROM post_log
)
SELECT user_name, list_sort(list_distinct(list(tag))) AS hashtags,
       CAST(count(DISTINCT tag) AS INTEGER) AS n_hashtags
FROM t WHERE user_name IS NOT NULL AND tag IS NOT NULL GROUP BY 1
) h
