-- Per run and label: p90 against the previous run of the suite, 5xx count, status.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
pairs AS (SELECT run_id, lag(run_id) OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS previous_run_id
          FROM test_runs),
bad AS (SELECT DISTINCT run_id FROM run_summaries GROUP BY run_id, label HAVING count(*) > 1),
lab AS (SELECT suite, run_id, label, min(seq) AS first_seq,
               count(*) FILTER (WHERE response_code IN ('500', '501', '502', '503')) AS errors_5xx
        FROM v GROUP BY suite, run_id, label),
p90 AS (SELECT run_id, label, CASE WHEN isnan(p90_ms) THEN NULL ELSE p90_ms END AS p90 FROM run_summaries),
j AS (SELECT l.suite, l.run_id, p.previous_run_id, l.label, l.errors_5xx, l.first_seq,
             pp.p90 AS prev, pc.p90 AS cur
      FROM lab l LEFT JOIN pairs p ON p.run_id = l.run_id
      LEFT JOIN p90 pc ON pc.run_id = l.run_id AND pc.label = l.label
      LEFT JOIN p90 pp ON pp.run_id = p.previous_run_id AND pp.label = l.label
      WHERE l.run_id NOT IN (SELECT run_id FROM bad)
        AND (p.previous_run_id IS NULL OR p.previous_run_id NOT IN (SELECT run_id FROM bad))),
d AS (SELECT *, prev - cur AS diff,
             CASE WHEN prev IS NULL OR cur IS NULL THEN NULL
                  WHEN cur = 0 THEN CASE WHEN prev - cur > 0 THEN 'Infinity'::DOUBLE
                                         WHEN prev - cur < 0 THEN '-Infinity'::DOUBLE END
                  ELSE (prev - cur) / cur * 100 END AS dev
      FROM j),
c AS (SELECT suite, run_id, previous_run_id, label, errors_5xx, first_seq,
             round_even(prev * 100, 0) / 100 + 0.0 AS p90_previous,
             round_even(cur * 100, 0) / 100 + 0.0 AS p90_current,
             round_even(diff * 100, 0) / 100 + 0.0 AS p90_difference,
             round_even(dev * 100, 0) / 100 + 0.0 AS deviation_pct,
             CASE WHEN errors_5xx = 0 AND dev >= -10 THEN 'PASS' ELSE 'FAIL' END AS status
      FROM d)
SELECT suite, run_id, previous_run_id, label, errors_5xx, p90_previous, p90_current,
       p90_difference, deviation_pct, status
FROM c
