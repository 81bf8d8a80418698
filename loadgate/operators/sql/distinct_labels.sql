-- Labels per run in order of first appearance.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
f AS (SELECT run_id, label, min(seq) AS first_seq FROM v GROUP BY ALL)
SELECT run_id, label, first_seq,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY first_seq) - 1 AS INT) AS position
FROM f
