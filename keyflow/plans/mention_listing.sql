-- All 'kafka' mention counts, positioned by count ascending, then name.
SELECT CAST(row_number() OVER (ORDER BY n_posts, user_name) AS INTEGER) AS position, user_name, n_posts
FROM (
SELECT json_extract_string(decode(value), '$.User.Name') AS user_name, count(*) AS n_posts
FROM post_log
WHERE contains(lower(json_extract_string(decode(value), '$.Text')), 'kafka')
  AND json_extract_string(decode(value), '$.User.Name') IS NOT NULL
GROUP BY 1
) m
