-- Summary p90 against the median of the label's five previous summarized runs.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, label ORDER BY seq DESC) AS r
                          FROM run_summaries WHERE label <> 'Total') WHERE r = 1),
o AS (SELECT run_id, row_number() OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS n FROM test_runs),
j AS (SELECT s.suite, s.run_id, s.label, o.n, s.p90_ms FROM s JOIN o ON o.run_id = s.run_id
      WHERE s.p90_ms IS NOT NULL AND NOT isnan(s.p90_ms)),
w AS (SELECT *, list(p90_ms) OVER (PARTITION BY suite, label ORDER BY n ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prev FROM j)
SELECT suite, run_id, label, p90_ms, CAST(coalesce(len(prev), 0) AS INT) AS baseline_runs,
       CASE WHEN coalesce(len(prev), 0) = 0 THEN NULL ELSE list_median(prev) END AS baseline_p90,
       CASE WHEN coalesce(len(prev), 0) = 0 OR p90_ms = 0 THEN NULL
            ELSE (list_median(prev) - p90_ms) / p90_ms * 100 END AS deviation_pct
FROM w
