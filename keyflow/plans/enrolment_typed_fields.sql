-- Enrolment CSV lines with at least 21 fields, typed, with the first field that fails to convert.
WITH l AS (
  SELECT source_file, line_number, string_split(line, ';') AS f,
         CASE WHEN regexp_replace(line, ';+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, ';+$', ''), ';')) END AS n_kept
  FROM enrolment_csv WHERE line_number <> 1
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS y,
    CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND trunc(TRY_CAST(f[11] AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(trunc(TRY_CAST(f[11] AS DOUBLE)) AS INTEGER) END AS sc,
    CASE WHEN regexp_full_match(f[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[13] AS DOUBLE) END AS dut,
    CASE WHEN regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[15] AS DOUBLE) END AS ing
  FROM l WHERE n_kept >= 21
)
SELECT source_file, line_number, y AS year, f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], sc AS studentCount,
       f[12], dut AS dutStudentsCount, f[14], ing AS ingStudentsCount, f[16], f[17], f[18], f[19], f[20], f[21],
       CASE WHEN y IS NULL THEN 'year' WHEN f[11] <> '' AND sc IS NULL THEN 'studentCount'
            WHEN f[13] <> '' AND dut IS NULL THEN 'dutStudentsCount'
            WHEN f[15] <> '' AND ing IS NULL THEN 'ingStudentsCount' END AS error
FROM c
