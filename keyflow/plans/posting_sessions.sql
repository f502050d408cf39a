-- Per user, sessions of distinct posts separated by gaps of more than 30 minutes.
WITH p AS (
  SELECT DISTINCT json_extract_string(v, '$.User.Id')::BIGINT AS uid, json_extract_string(v, '$.Id')::BIGINT AS pid,
         json_extract_string(v, '$.CreatedAt')::BIGINT AS c
  FROM (SELECT decode(value) AS v FROM post_log)
), f AS (
  SELECT *, CASE WHEN c - lag(c) OVER (PARTITION BY uid ORDER BY c) > 1800000 THEN 1 ELSE 0 END AS new
  FROM p WHERE uid IS NOT NULL AND pid IS NOT NULL AND c IS NOT NULL
), s AS (SELECT *, sum(new) OVER (PARTITION BY uid ORDER BY c ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT uid AS user_id, make_timestamp(min(c) * 1000) AS session_start, make_timestamp(max(c) * 1000) AS session_end,
       count(DISTINCT pid) AS n_posts
FROM s GROUP BY uid, sid
