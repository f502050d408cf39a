-- Uses of each hashtag per author display name.
WITH t AS (
  SELECT json_extract_string(decode(value), '$.User.Name') AS user_name,
         unnest(json_extract_string(decode(value), '$.HashtagEntities[*].Text')) AS tag
  FROM post_log
)
SELECT user_name, tag, count(*) AS n_uses FROM t
WHERE user_name IS NOT NULL AND tag IS NOT NULL GROUP BY 1, 2
