-- Strict and lenient run verdicts per run with valid samples.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
t5 AS (SELECT run_id, count(*) FILTER (WHERE response_code IN ('500','501','502','503')) AS total_5xx FROM v GROUP BY run_id),
tot AS (SELECT run_id, CASE WHEN regexp_full_match(trim(replace(error_pct, '%', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(error_pct, '%', '')) AS DOUBLE) END AS total_error_pct
        FROM (SELECT run_id, error_pct,
                     row_number() OVER (PARTITION BY run_id
                                        ORDER BY CASE WHEN label = 'Total' THEN 0 ELSE 1 END,
                                                 CASE WHEN label = 'Total' THEN seq ELSE -seq END) AS r
              FROM run_summaries) WHERE r = 1)
SELECT t5.run_id, tot.total_error_pct, t5.total_5xx,
       CASE WHEN tot.total_error_pct <= 1 AND t5.total_5xx <= 1 THEN 'PASS' ELSE 'FAIL' END AS verdict_strict,
       CASE WHEN tot.total_error_pct > 1 AND t5.total_5xx > 1 THEN 'FAIL' ELSE 'PASS' END AS verdict_lenient
FROM t5 LEFT JOIN tot ON tot.run_id = t5.run_id
