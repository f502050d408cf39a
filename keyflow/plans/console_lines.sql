-- Console lines split at their first separator (':' for schedule files, '&' for post backups).
WITH l AS (
  SELECT *, CASE WHEN source_file LIKE 'console/schedule-%.txt' OR source_file LIKE '%/console/schedule-%.txt' THEN ':'
                 WHEN source_file LIKE 'console/posts-backup-%.txt' OR source_file LIKE '%/console/posts-backup-%.txt' THEN '&' END AS sep
  FROM console_files
)
SELECT source_file, line_number,
       CASE WHEN strpos(line, sep) > 0 THEN substr(line, 1, strpos(line, sep) - 1) END AS key,
       CASE WHEN strpos(line, sep) > 0 THEN substr(line, strpos(line, sep) + 1) ELSE line END AS value
FROM l WHERE sep IS NOT NULL
