-- Each consumer group's committed position against the end of each enrolment partition.
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset, committed_at,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits
), e AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM (
    SELECT topic, "partition", "offset" FROM enrolment_log
    UNION ALL SELECT topic, "partition", "offset" FROM txn_markers) GROUP BY 1, 2
)
SELECT c.group_id, c.topic, c."partition", c.committed_offset AS position, e.end_offset,
       e.end_offset - c.committed_offset AS lag, c.committed_at AS last_commit_at
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
WHERE c.rn = 1
