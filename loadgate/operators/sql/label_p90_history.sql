-- Per suite and label, summary p90 per run with the change from the previous summarized run.
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, label ORDER BY seq DESC) AS r
                          FROM run_summaries WHERE label <> 'Total') WHERE r = 1),
o AS (SELECT run_id, triggered_at, row_number() OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS n FROM test_runs),
j AS (SELECT s.suite, s.label, s.run_id, o.triggered_at, o.n,
             CASE WHEN isnan(s.p90_ms) THEN NULL ELSE s.p90_ms END AS p90_ms
      FROM s JOIN o ON o.run_id = s.run_id),
w AS (SELECT *, lag(run_id) OVER (PARTITION BY suite, label ORDER BY n) AS prev_run_id,
             lag(p90_ms) OVER (PARTITION BY suite, label ORDER BY n) AS prev_p90_ms FROM j)
SELECT suite, label, run_id, triggered_at, p90_ms, prev_run_id, prev_p90_ms,
       CASE WHEN p90_ms IS NULL OR prev_p90_ms IS NULL OR prev_p90_ms = 0 THEN NULL
            ELSE (p90_ms - prev_p90_ms) / prev_p90_ms * 100 END AS change_pct
FROM w
