-- Change of each label's mean times since the previous run, by phase of the response.
WITH v AS (SELECT DISTINCT * FROM request_samples
           WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL
             AND latency_ms IS NOT NULL AND connect_ms IS NOT NULL),
m AS (SELECT run_id, label, avg(elapsed_ms) AS e, avg(latency_ms) AS f, avg(elapsed_ms - latency_ms) AS r, avg(connect_ms) AS c
      FROM v GROUP BY run_id, label),
o AS (SELECT suite, run_id, lag(run_id) OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS previous_run_id
      FROM test_runs)
SELECT o.suite, o.run_id, o.previous_run_id, b.label, b.e - a.e AS elapsed_change_ms, b.f - a.f AS first_byte_change_ms,
       b.r - a.r AS receive_change_ms, b.c - a.c AS connect_change_ms
FROM o JOIN m b ON b.run_id = o.run_id JOIN m a ON a.run_id = o.previous_run_id AND a.label IS NOT DISTINCT FROM b.label
