-- Enrolment CSV data lines that are not records, with the first reason that applies.
WITH l AS (
  SELECT source_file, line_number, line, string_split(line, ';') AS f,
         CASE WHEN regexp_replace(line, ';+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, ';+$', ''), ';')) END AS n_kept
  FROM enrolment_csv WHERE line_number <> 1
), c AS (
  SELECT *,
    regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AS year_ok,
    f[11] = '' OR (regexp_full_match(f[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND trunc(TRY_CAST(f[11] AS DOUBLE)) BETWEEN -2147483648 AND 2147483647) AS count_ok,
    f[13] = '' OR regexp_full_match(f[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS dut_ok,
    f[15] = '' OR regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ing_ok
  FROM l
)
SELECT source_file, line_number, line,
  CASE WHEN n_kept < 21 THEN 'short_row' WHEN NOT year_ok THEN 'bad_year'
       WHEN NOT count_ok THEN 'bad_student_count' WHEN NOT dut_ok THEN 'bad_dut_count'
       WHEN NOT ing_ok THEN 'bad_ing_count' END AS reason
FROM c
WHERE n_kept < 21 OR NOT year_ok OR NOT count_ok OR NOT dut_ok OR NOT ing_ok
