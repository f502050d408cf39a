-- Enrolment CSV data lines that are records: year and truncated student count.
WITH l AS (
  SELECT source_file, line_number, string_split(line, ';') AS f,
         CASE WHEN regexp_replace(line, ';+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, ';+$', ''), ';')) END AS n_kept
  FROM enrolment_csv WHERE line_number <> 1
)
SELECT source_file, line_number, TRY_CAST(f[1] AS INTEGER) AS year,
       TRY_CAST(trunc(TRY_CAST(NULLIF(f[11], '') AS DOUBLE)) AS INTEGER) AS studentCount
FROM l
WHERE n_kept >= 21
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND (f[11] = '' OR (regexp_full_match(f[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND trunc(TRY_CAST(f[11] AS DOUBLE)) BETWEEN -2147483648 AND 2147483647))
  AND (f[13] = '' OR regexp_full_match(f[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
  AND (f[15] = '' OR regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
