-- Each current schedule key as a UTC date-time in whole seconds; null unless sign and digits.
SELECT key, CASE WHEN regexp_full_match(key, '[+-]?[0-9]+')
                 THEN make_timestamp(trunc(key::BIGINT / 1000)::BIGINT * 1000000) END AS starts_at
FROM (
WITH s AS (
  SELECT decode(key) AS key, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
         row_number() OVER (PARTITION BY decode(key)
                            ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn
  FROM schedule_log
)
SELECT key, value FROM s WHERE rn = 1 AND value IS NOT NULL
) c
