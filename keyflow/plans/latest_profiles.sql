-- One current profile per user id: the profile of the latest post by CreatedAt.
WITH p AS (
  SELECT json_extract_string(v, '$.User.Id')::BIGINT AS user_id,
         json_extract_string(v, '$.User.Name') AS user_name,
         json_extract_string(v, '$.User.ScreenName') AS screen_name,
         coalesce(json_extract_string(v, '$.User.FollowersCount')::INTEGER, 0) AS followers_count,
         coalesce(json_extract_string(v, '$.User.FriendsCount')::INTEGER, 0) AS friends_count,
         json_extract_string(v, '$.User.Lang') AS lang,
         coalesce(json_extract_string(v, '$.User.Verified')::BOOLEAN, false) AS verified,
         json_extract_string(v, '$.CreatedAt')::BIGINT AS c,
         json_extract_string(v, '$.Id')::BIGINT AS id, ts
  FROM (SELECT decode(value) AS v, "timestamp" AS ts FROM post_log)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, id DESC NULLS LAST, ts DESC) AS rn
  FROM p WHERE user_id IS NOT NULL AND c IS NOT NULL
)
SELECT user_id, user_name, screen_name, followers_count, friends_count, lang, verified,
       make_timestamp(c * 1000) AS last_post_at
FROM r WHERE rn = 1
