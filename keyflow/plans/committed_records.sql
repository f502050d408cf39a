-- Enrolment records visible under read-committed isolation.
WITH m AS (
  SELECT topic, "partition", producer_id, "offset" AS end_offset, marker,
         coalesce(lag("offset") OVER (PARTITION BY topic, "partition", producer_id ORDER BY "offset"), -1) AS prev
  FROM txn_markers
)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM enrolment_log r WHERE NOT r.transactional
UNION ALL
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM enrolment_log r JOIN m
  ON r.topic = m.topic AND r."partition" = m."partition" AND r.producer_id = m.producer_id
 AND r."offset" > m.prev AND r."offset" < m.end_offset
WHERE r.transactional AND m.marker = 'COMMIT'
