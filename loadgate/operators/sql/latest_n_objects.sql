-- The two newest objects of each suite folder perf/S/.
WITH f AS (SELECT 'perf/' || split_part(key, '/', 2) || '/' AS folder, key, last_modified
           FROM bucket_objects WHERE starts_with(key, 'perf/') AND len(string_split(key, '/')) >= 3),
r AS (SELECT *, row_number() OVER (PARTITION BY folder ORDER BY last_modified DESC, key) AS rank FROM f)
SELECT folder, CAST(rank AS INT) AS rank, key, last_modified FROM r WHERE rank <= 2
