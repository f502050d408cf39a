-- Post backup console lines (key&JSON) as records in append order.
WITH l AS (
  SELECT * FROM console_files
  WHERE (source_file LIKE 'console/posts-backup-%.txt' OR source_file LIKE '%/console/posts-backup-%.txt') AND strpos(line, '&') > 0
)
SELECT substr(line, 1, strpos(line, '&') - 1) AS key, substr(line, strpos(line, '&') + 1) AS value,
       row_number() OVER (ORDER BY source_file, line_number) AS seq
FROM l
