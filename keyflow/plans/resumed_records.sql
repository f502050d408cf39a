-- Each consumer group's enrolment records from its latest committed position on.
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits
)
SELECT c.group_id, r.topic, r."partition", r."offset", r.key, r.value
FROM c JOIN enrolment_log r ON r.topic = c.topic AND r."partition" = c."partition"
 AND r."offset" >= c.committed_offset
WHERE c.rn = 1
