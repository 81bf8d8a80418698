-- Per run and label, server errors 500-503.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, label, count(*) FILTER (WHERE response_code IN ('500','501','502','503')) AS errors_5xx
FROM v GROUP BY ALL
