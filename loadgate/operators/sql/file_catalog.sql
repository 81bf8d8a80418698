-- Objects whose key starts with perf/.
SELECT key, last_modified, size FROM bucket_objects WHERE starts_with(key, 'perf/')
