-- Every post record once: topic, partition, offset, key, value.
SELECT topic, "partition", "offset", key, value FROM post_log
