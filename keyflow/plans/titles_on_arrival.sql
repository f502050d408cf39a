-- Keyword ('bdxio') posts with the title that the schedule held when each arrived.
WITH p AS (
  SELECT topic, "partition", "offset", "timestamp", json_extract_string(decode(value), '$.Id')::BIGINT AS post_id,
         json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c, json_extract_string(decode(value), '$.Text') AS t
  FROM post_log
), k AS (
  SELECT *, (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR AS key
  FROM p WHERE c IS NOT NULL AND contains(lower(t), 'bdxio')
)
SELECT k.topic, k."partition", k."offset", k.post_id, k.key,
       CASE WHEN s.value IS NULL THEN NULL ELSE decode(s.value) END AS talk
FROM k LEFT JOIN schedule_log s ON decode(s.key) = k.key AND s."timestamp" <= k."timestamp"
QUALIFY row_number() OVER (PARTITION BY k.topic, k."partition", k."offset" ORDER BY s."timestamp" DESC NULLS LAST, s."offset" DESC) = 1
