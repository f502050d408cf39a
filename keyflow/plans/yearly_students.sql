-- Students per place, programme group and year, compared with the year before.
WITH l AS (
  SELECT source_file, line_number, string_split(line, ';') AS f,
         CASE WHEN regexp_replace(line, ';+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, ';+$', ''), ';')) END AS n_kept
  FROM enrolment_csv WHERE line_number <> 1
)
, good AS (
  SELECT DISTINCT f[1:21] AS line FROM l
  WHERE n_kept >= 21
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND (f[11] = '' OR (regexp_full_match(f[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND trunc(TRY_CAST(f[11] AS DOUBLE)) BETWEEN -2147483648 AND 2147483647))
    AND (f[13] = '' OR regexp_full_match(f[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (f[15] = '' OR regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
), years AS (
  SELECT line[20] AS geo, line[4] AS unit, line[5] AS programme, line[1]::INTEGER AS year,
         sum(trunc(TRY_CAST(NULLIF(line[11], '') AS DOUBLE))::BIGINT)::BIGINT AS n,
         coalesce(sum(trunc(TRY_CAST(NULLIF(line[11], '') AS DOUBLE))::BIGINT) FILTER (line[9] = '2'), 0) AS women
  FROM good GROUP BY ALL
)
SELECT a.geo, a.unit, a.programme, a.year, a.n, a.women / nullif(a.n, 0) AS women_share,
       b.n AS previous_students, a.n - b.n AS change, (a.n - b.n) / nullif(b.n, 0) AS growth
FROM years a LEFT JOIN years b
  ON a.geo = b.geo AND a.unit = b.unit AND a.programme = b.programme AND b.year = a.year - 1
