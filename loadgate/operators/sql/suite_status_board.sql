-- Each suite's newest gated run, and the runs that failed since the last one that passed.
WITH gate AS (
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
      FROM d),
tot AS (SELECT run_id, CASE WHEN regexp_full_match(trim(replace(error_pct, '%', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(error_pct, '%', '')) AS DOUBLE) END AS total_error_pct
        FROM (SELECT run_id, error_pct,
                     row_number() OVER (PARTITION BY run_id
                                        ORDER BY CASE WHEN label = 'Total' THEN 0 ELSE 1 END,
                                                 CASE WHEN label = 'Total' THEN seq ELSE -seq END) AS r
              FROM run_summaries) WHERE r = 1),
g AS (SELECT c.*, CAST(row_number() OVER (PARTITION BY c.run_id ORDER BY first_seq) - 1 AS INT) AS row_index,
             CASE WHEN deviation_pct IS NULL THEN NULL WHEN deviation_pct < -10 THEN 'red'
                  WHEN deviation_pct < 0 THEN 'amber' ELSE 'green' END AS band,
             tot.total_error_pct,
             CAST(sum(errors_5xx) OVER (PARTITION BY c.run_id) AS BIGINT) AS total_5xx
      FROM c LEFT JOIN tot ON tot.run_id = c.run_id),
gv AS (SELECT *, CASE WHEN total_error_pct <= 1 AND total_5xx <= 1 THEN 'PASS' ELSE 'FAIL' END AS verdict FROM g)
SELECT suite, run_id, previous_run_id, row_index, label, errors_5xx, p90_previous, p90_current,
       p90_difference, deviation_pct, status, band, total_error_pct, total_5xx, verdict,
       CASE WHEN verdict = 'PASS' THEN 'green' ELSE 'red' END AS verdict_band
FROM gv
),
r AS (SELECT g.suite, g.run_id, any_value(g.verdict) AS verdict, CAST(count(*) FILTER (WHERE g.status = 'FAIL') AS INT) AS failing_labels,
             min(g.deviation_pct) AS deviation_pct, any_value(t.triggered_at) AS triggered_at
      FROM gate g JOIN test_runs t USING (run_id) GROUP BY g.suite, g.run_id),
n AS (SELECT *, row_number() OVER (PARTITION BY suite ORDER BY triggered_at DESC, run_id) AS back FROM r),
p AS (SELECT suite, min(back) AS back, arg_min(run_id, back) AS run_id FROM n WHERE verdict = 'PASS' GROUP BY suite)
SELECT n.suite, n.run_id, n.triggered_at, n.verdict, n.failing_labels,
       (SELECT min(label) FROM gate g WHERE g.run_id = n.run_id AND g.deviation_pct = n.deviation_pct) AS slowest_label, n.deviation_pct,
       CAST((SELECT count(*) FROM n f WHERE f.suite = n.suite AND f.back < coalesce(p.back, 1e9)) AS INT) AS failing_runs,
       (SELECT arg_max(run_id, back) FROM n f WHERE f.suite = n.suite AND f.back < coalesce(p.back, 1e9)) AS failing_since_run_id,
       p.run_id AS last_passing_run_id
FROM n LEFT JOIN p ON p.suite = n.suite WHERE n.back = 1
