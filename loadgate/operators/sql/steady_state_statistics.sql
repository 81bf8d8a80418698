-- Per run and label, statistics after the planned ramp-up.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
st AS (SELECT run_id, min(start_ms) AS run_start FROM v GROUP BY run_id),
s AS (SELECT v.* FROM v JOIN st USING (run_id) JOIN test_runs t USING (run_id)
      WHERE v.start_ms >= st.run_start + 1000 * t.ramp_up_s)
SELECT run_id, label, count(*) AS samples,
       100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS error_pct,
       avg(elapsed_ms) AS mean_ms,
       CAST(quantile_disc(elapsed_ms, 0.90) AS DOUBLE) AS p90_ms,
       CAST(quantile_disc(elapsed_ms, 0.99) AS DOUBLE) AS p99_ms
FROM s GROUP BY ALL
