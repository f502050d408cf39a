-- Authors who went from one talk to the next, by the hours of their keyword ('bdxio') posts.
WITH p AS (
  SELECT json_extract_string(decode(value), '$.User.Id')::BIGINT AS author,
         json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c, json_extract_string(decode(value), '$.Text') AS t
  FROM post_log
), s AS (
  SELECT decode(key) AS key, value FROM schedule_log
  QUALIFY row_number() OVER (PARTITION BY decode(key) ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) = 1
), talks AS (SELECT key, decode(value) AS talk FROM s WHERE value IS NOT NULL),
visits AS (
  SELECT DISTINCT author, key, talk FROM p JOIN talks ON key = (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR
  WHERE author IS NOT NULL AND contains(lower(t), 'bdxio')
), moves AS (
  SELECT *, lead(key) OVER w AS to_key, lead(talk) OVER w AS to_talk FROM visits
  WINDOW w AS (PARTITION BY author ORDER BY key::BIGINT)
)
SELECT key, to_key, any_value(talk), any_value(to_talk), count(*) AS n_authors,
       count(*) / (SELECT count(*) FROM visits v WHERE v.key = moves.key) AS share
FROM moves WHERE to_key IS NOT NULL GROUP BY key, to_key
