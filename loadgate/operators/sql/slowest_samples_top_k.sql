-- Per run and label, the five slowest samples.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, label ORDER BY elapsed_ms DESC, seq) AS rank FROM v)
SELECT run_id, label, CAST(rank AS INT) AS rank, seq, elapsed_ms, response_code, start_ms
FROM r WHERE rank <= 5
