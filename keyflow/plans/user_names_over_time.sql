-- Every display name each user id posted under, with first and last use.
WITH p AS (
  SELECT json_extract_string(v, '$.User.Id')::BIGINT AS user_id, json_extract_string(v, '$.User.Name') AS user_name,
         json_extract_string(v, '$.CreatedAt')::BIGINT AS c
  FROM (SELECT decode(value) AS v FROM post_log)
)
SELECT user_id, user_name, make_timestamp(min(c) * 1000) AS first_seen, make_timestamp(max(c) * 1000) AS last_seen,
       count(*) AS n_posts
FROM p WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND c IS NOT NULL GROUP BY 1, 2
