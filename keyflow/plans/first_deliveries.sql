-- Post records without redeliveries: the first delivery of each identical key and value.
SELECT topic, "partition", "offset", key, value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM post_log) WHERE rn = 1
