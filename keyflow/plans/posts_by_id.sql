-- One row per post id: the delivery with the latest log time (then partition, offset), decoded.
WITH p AS (
  SELECT json_extract_string(v, '$.Id')::BIGINT AS post_id,
         json_extract_string(v, '$.CreatedAt')::BIGINT AS c,
         json_extract_string(v, '$.User.Id')::BIGINT AS user_id,
         json_extract_string(v, '$.User.Name') AS user_name,
         json_extract_string(v, '$.Text') AS text,
         coalesce(list_filter(json_extract_string(v, '$.HashtagEntities[*].Text'), lambda x: x IS NOT NULL), []) AS hashtags,
         coalesce(json_extract_string(v, '$.Retweet')::BOOLEAN, false) AS retweet,
         coalesce(json_extract_string(v, '$.FavoriteCount')::INTEGER, 0) AS favorite_count,
         row_number() OVER (PARTITION BY json_extract_string(v, '$.Id')::BIGINT
                            ORDER BY ts DESC, part DESC, off DESC) AS rn
  FROM (SELECT decode(value) AS v, "timestamp" AS ts, "partition" AS part, "offset" AS off FROM post_log)
)
SELECT post_id, make_timestamp(c * 1000) AS created_at, CAST(make_timestamp(c * 1000) AS DATE) AS day,
       user_id, user_name, text, hashtags, retweet, favorite_count
FROM p WHERE rn = 1 AND post_id IS NOT NULL
