-- Per run and label, counts of each server-error code.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, label,
       count(*) FILTER (WHERE response_code = '500') AS c500,
       count(*) FILTER (WHERE response_code = '501') AS c501,
       count(*) FILTER (WHERE response_code = '502') AS c502,
       count(*) FILTER (WHERE response_code = '503') AS c503
FROM v GROUP BY ALL
