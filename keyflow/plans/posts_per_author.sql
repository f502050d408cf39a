-- All posts per author display name.
SELECT json_extract_string(decode(value), '$.User.Name') AS user_name, count(*) AS n_posts
FROM post_log
WHERE json_extract_string(decode(value), '$.User.Name') IS NOT NULL
GROUP BY 1
