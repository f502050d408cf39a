-- Enrolment CSV data lines as their field count and first 21 text fields.
WITH l AS (SELECT source_file, line_number, string_split(line, ';') AS f FROM enrolment_csv WHERE line_number <> 1)
SELECT source_file, line_number, CAST(len(f) AS INTEGER) AS n_fields,
  f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15],
  f[16], f[17], f[18], f[19], f[20], f[21]
FROM l
