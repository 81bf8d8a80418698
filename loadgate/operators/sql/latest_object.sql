-- The newest object (ties: smallest key) and its prefix.
SELECT key, last_modified, coalesce(regexp_extract(key, '^(.*/)', 1), '') AS prefix
FROM bucket_objects ORDER BY last_modified DESC, key LIMIT 1
