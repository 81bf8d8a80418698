-- Objects per parent prefix.
SELECT coalesce(regexp_extract(key, '^(.*/)', 1), '') AS prefix, count(*) AS objects,
       CAST(sum(size) AS BIGINT) AS total_size, max(last_modified) AS newest
FROM bucket_objects GROUP BY 1
