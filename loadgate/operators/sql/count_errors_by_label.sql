-- Valid samples per run, label and exact response code.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, label, response_code, count(*) AS count FROM v GROUP BY ALL
