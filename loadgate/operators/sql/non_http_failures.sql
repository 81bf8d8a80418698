-- Per suite, each non-HTTP failure text with counts and first and last start.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT suite, substr(response_code, 25) AS failure, count(*) AS samples,
       count(DISTINCT run_id) AS runs, min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms
FROM v WHERE starts_with(response_code, 'Non HTTP response code: ')
GROUP BY ALL
