-- Version history of each schedule key; repeated equal values merge into one version.
WITH s AS (
  SELECT decode(key) AS key, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
         "offset", "timestamp" FROM schedule_log
), w AS (
  SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "offset", "timestamp") AS pv,
         row_number() OVER (PARTITION BY key ORDER BY "offset", "timestamp") AS rn
  FROM s
), st AS (SELECT * FROM w WHERE rn = 1 OR pv IS DISTINCT FROM value)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY "offset", "timestamp") AS INTEGER) AS version,
       value AS title, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY key ORDER BY "offset", "timestamp") AS valid_to,
       lead("timestamp") OVER (PARTITION BY key ORDER BY "offset", "timestamp") IS NULL AS is_current
FROM st
