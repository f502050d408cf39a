-- Transactions on the enrolment topic, each ended by its producer's next marker.
WITH r AS (
  SELECT r.topic, r."partition", r.producer_id, r."offset", r."timestamp",
         (SELECT min(m."offset") FROM txn_markers m
          WHERE m.topic = r.topic AND m."partition" = r."partition" AND m.producer_id = r.producer_id
            AND m."offset" > r."offset") AS end_offset
  FROM enrolment_log r WHERE r.transactional AND r.producer_id IS NOT NULL
)
SELECT r.topic, r."partition", r.producer_id, min(r."offset") AS first_offset, max(r."offset") AS last_offset,
       count(*) AS n_records,
       CASE any_value(m.marker) WHEN 'COMMIT' THEN 'committed' WHEN 'ABORT' THEN 'aborted' ELSE 'open' END AS outcome,
       arg_min(r."timestamp", r."offset") AS started_at, any_value(m."timestamp") AS ended_at
FROM r LEFT JOIN txn_markers m
  ON m.topic = r.topic AND m."partition" = r."partition" AND m.producer_id = r.producer_id AND m."offset" = r.end_offset
GROUP BY r.topic, r."partition", r.producer_id, r.end_offset
