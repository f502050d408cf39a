-- Posts whose text contains 'kafka' (any case), per author display name.
SELECT json_extract_string(decode(value), '$.User.Name') AS user_name, count(*) AS n_posts
FROM post_log
WHERE contains(lower(json_extract_string(decode(value), '$.Text')), 'kafka')
  AND json_extract_string(decode(value), '$.User.Name') IS NOT NULL
GROUP BY 1
