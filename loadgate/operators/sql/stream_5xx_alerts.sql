-- Label-minutes with at least five server errors.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, label, CAST(floor(start_ms / 60000) * 60000 AS BIGINT) AS window_start,
       count(*) AS errors_5xx
FROM v WHERE response_code IN ('500','501','502','503')
GROUP BY ALL HAVING count(*) >= 5
