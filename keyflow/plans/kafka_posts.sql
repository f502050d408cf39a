-- Post records whose text contains 'kafka' in any case.
SELECT topic, "partition", "offset", json_extract_string(decode(value), '$.Id')::BIGINT AS post_id,
       json_extract_string(decode(value), '$.Text') AS text
FROM post_log WHERE contains(lower(json_extract_string(decode(value), '$.Text')), 'kafka')
