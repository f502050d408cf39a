-- Every post record with its envelope unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp" FROM post_log
