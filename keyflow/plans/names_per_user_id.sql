-- Distinct display names per user id, sorted.
WITH p AS (
  SELECT json_extract_string(decode(value), '$.User.Id')::BIGINT AS user_id,
         json_extract_string(decode(value), '$.User.Name') AS name
  FROM post_log
)
SELECT user_id, list_sort(list_distinct(list(name))) AS names, CAST(count(DISTINCT name) AS INTEGER) AS n_names
FROM p WHERE user_id IS NOT NULL AND name IS NOT NULL GROUP BY 1
