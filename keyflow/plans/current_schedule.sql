-- The schedule changelog as a table: latest title per key, deletes applied.
WITH s AS (
  SELECT decode(key) AS key, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
         row_number() OVER (PARTITION BY decode(key)
                            ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn
  FROM schedule_log
)
SELECT key, value FROM s WHERE rn = 1 AND value IS NOT NULL
