-- Distinct valid samples whose code is exactly 500, 501, 502 or 503.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, seq, label, response_code, start_ms, elapsed_ms
FROM v WHERE response_code IN ('500', '501', '502', '503')
