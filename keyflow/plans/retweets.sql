-- Retweeted texts with their original post and the extent of their spread.
WITH p AS (
  SELECT json_extract_string(decode(value), '$.Id')::BIGINT AS id, json_extract_string(decode(value), '$.Text') AS text,
         json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS created,
         json_extract_string(decode(value), '$.User.Id')::BIGINT AS author_id,
         json_extract_string(decode(value), '$.User.Name') AS author, "timestamp", "partition", "offset"
  FROM post_log
), once AS (
  SELECT *, regexp_extract(text, '^(RT @[A-Za-z0-9_]+: )+') AS marks FROM p
  WHERE id IS NOT NULL AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1
), originals AS (
  SELECT * FROM once WHERE marks = ''
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY created NULLS LAST, id) = 1
), spread AS (
  SELECT substr(text, length(marks) + 1) AS root_text, count(*) AS n_retweets, count(DISTINCT author_id) AS n_authors,
         max(len(regexp_extract_all(marks, 'RT @[A-Za-z0-9_]+: '))) AS max_depth,
         make_timestamp(min(created) * 1000) AS first_at, make_timestamp(max(created) * 1000) AS last_at
  FROM once WHERE marks <> '' GROUP BY 1
)
SELECT root_text, o.id, o.author, n_retweets, n_authors, max_depth, first_at, last_at
FROM spread LEFT JOIN originals o ON o.text = root_text
