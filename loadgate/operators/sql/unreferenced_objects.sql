-- Objects no summary row points to, with their kind.
SELECT key, last_modified, size,
       CASE WHEN size = 0 THEN 'empty' WHEN contains(key, '/old/') THEN 'copy'
            WHEN starts_with(key, 'comparison/') THEN 'output' WHEN strpos(key, '/') = 0 THEN 'top_level'
            ELSE 'other' END AS kind
FROM bucket_objects WHERE key NOT IN (SELECT object_key FROM run_summaries)
