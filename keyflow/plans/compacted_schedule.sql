-- The schedule changelog compacted to the latest live record per key, with its position.
WITH s AS (
  SELECT decode(key) AS key, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
         "partition", "offset", "timestamp",
         row_number() OVER (PARTITION BY decode(key)
                            ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn
  FROM schedule_log
)
SELECT key, value, "partition", "offset", "timestamp" FROM s WHERE rn = 1 AND value IS NOT NULL
