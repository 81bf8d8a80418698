-- Objects and bytes per top folder, UTC month and storage class.
SELECT CASE WHEN strpos(key, '/') > 0 THEN split_part(key, '/', 1) ELSE '' END AS folder,
       strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m') AS month, storage_class,
       count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes
FROM bucket_objects GROUP BY ALL
