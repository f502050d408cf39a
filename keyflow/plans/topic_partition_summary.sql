-- Record count, offset range, time range and null values per topic partition.
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp", value FROM post_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM schedule_log
  UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM enrolment_log
)
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM r GROUP BY 1, 2
