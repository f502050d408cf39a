-- One row per hashtag entity of each post, in list order, with the author name.
WITH p AS (
  SELECT topic, "partition", "offset", json_extract_string(decode(value), '$.User.Name') AS user_name,
         json_extract(decode(value), '$.HashtagEntities') AS arr
  FROM post_log
), e AS (
  SELECT topic, "partition", "offset", user_name, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i
  FROM p WHERE json_type(arr) = 'ARRAY'
)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS position, user_name,
       json_extract_string(arr, '$[' || i || '].Text') AS tag,
       coalesce(json_extract_string(arr, '$[' || i || '].Start')::INTEGER, 0) AS tag_start,
       coalesce(json_extract_string(arr, '$[' || i || '].End')::INTEGER, 0) AS tag_end
FROM e
