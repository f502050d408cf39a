-- Post records re-keyed by author display name, value unchanged.
SELECT topic, "partition", "offset", json_extract_string(decode(value), '$.User.Name') AS key, value FROM post_log
