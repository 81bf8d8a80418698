-- Observed run length against ramp-up plus hold, and the longest pause between starts.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
span AS (SELECT run_id, (max(start_ms + elapsed_ms) - min(start_ms)) / 1000.0 AS observed_s FROM v GROUP BY run_id),
st AS (SELECT DISTINCT run_id, start_ms FROM v),
g AS (SELECT run_id, coalesce(max(start_ms - prev), 0) / 1000.0 AS max_gap_s
      FROM (SELECT run_id, start_ms, lag(start_ms) OVER (PARTITION BY run_id ORDER BY start_ms) AS prev FROM st)
      GROUP BY run_id)
SELECT t.run_id, CAST(t.ramp_up_s + t.duration_s AS INT) AS planned_s, span.observed_s, g.max_gap_s
FROM test_runs t JOIN span USING (run_id) JOIN g USING (run_id)
