-- Each run with the previous run of its suite (equal times: larger run_id first).
SELECT suite, run_id, triggered_at,
       CAST(row_number() OVER w AS INT) AS run_number,
       lag(run_id) OVER w AS previous_run_id, lag(triggered_at) OVER w AS previous_triggered_at
FROM test_runs WINDOW w AS (PARTITION BY suite ORDER BY triggered_at, run_id DESC)
