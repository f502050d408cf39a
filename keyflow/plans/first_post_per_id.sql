-- Per post id the earliest delivery (log time, partition, offset), plus every record without an id.
WITH p AS (
  SELECT topic, "partition", "offset", "timestamp", json_extract_string(decode(value), '$.Id')::BIGINT AS post_id
  FROM post_log
), r AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY "timestamp", "partition", "offset") AS rn
  FROM p WHERE post_id IS NOT NULL
)
SELECT topic, "partition", "offset", post_id FROM r WHERE rn = 1
UNION ALL
SELECT topic, "partition", "offset", post_id FROM p WHERE post_id IS NULL
