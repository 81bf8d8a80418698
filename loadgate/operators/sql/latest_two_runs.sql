-- Newest and second-newest object per suite folder.
WITH f AS (SELECT 'perf/' || split_part(key, '/', 2) || '/' AS folder, key, last_modified
           FROM bucket_objects WHERE starts_with(key, 'perf/') AND len(string_split(key, '/')) >= 3),
r AS (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY last_modified DESC, key) AS rank FROM f)
SELECT folder, max(key) FILTER (WHERE rank = 1) AS current_key,
       max(last_modified) FILTER (WHERE rank = 1) AS current_modified,
       max(key) FILTER (WHERE rank = 2) AS previous_key,
       max(last_modified) FILTER (WHERE rank = 2) AS previous_modified
FROM r GROUP BY folder
