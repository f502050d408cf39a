-- Records and students per year, programme group, sector and sex, from the CSV lines that are records.
WITH l AS (
  SELECT string_split(line, ';') AS f,
         CASE WHEN regexp_replace(line, ';+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, ';+$', ''), ';')) END AS n_kept
  FROM enrolment_csv WHERE line_number <> 1
), good AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS year, NULLIF(f[5], '') AS "group", NULLIF(f[7], '') AS sector, NULLIF(f[9], '') AS sex,
         TRY_CAST(trunc(TRY_CAST(NULLIF(f[11], '') AS DOUBLE)) AS INTEGER) AS students
  FROM l
  WHERE n_kept >= 21
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND (f[11] = '' OR (regexp_full_match(f[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND trunc(TRY_CAST(f[11] AS DOUBLE)) BETWEEN -2147483648 AND 2147483647))
    AND (f[13] = '' OR regexp_full_match(f[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (f[15] = '' OR regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
)
SELECT year, "group", sector, sex, count(*) AS n_records, coalesce(sum(students), 0)::BIGINT AS n_students,
       count(*) FILTER (WHERE students IS NULL) AS n_null_counts
FROM good GROUP BY ALL
