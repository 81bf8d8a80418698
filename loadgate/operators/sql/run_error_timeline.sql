-- First minute whose failure share reaches 5 %, per run and label.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
m AS (SELECT run_id, label, CAST(floor(start_ms / 60000) * 60000 AS BIGINT) AS minute_start,
             count(*) AS samples, count(*) FILTER (WHERE NOT success) AS failures,
             100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS error_pct
      FROM v GROUP BY ALL),
o AS (SELECT run_id, label, arg_min(minute_start, minute_start) AS onset,
             arg_min(samples, minute_start) AS samples, arg_min(failures, minute_start) AS failures,
             arg_min(error_pct, minute_start) AS error_pct
      FROM m WHERE error_pct >= 5 GROUP BY run_id, label),
s AS (SELECT run_id, min(start_ms) AS run_start FROM v GROUP BY run_id)
SELECT t.suite, o.run_id, o.label, o.onset AS onset_minute_start,
       CAST(floor((o.onset - floor(s.run_start / 60000) * 60000) / 60000) AS INT) AS minutes_in,
       o.onset < s.run_start + t.ramp_up_s * 1000 AS in_ramp_up, o.samples, o.failures, o.error_pct
FROM o JOIN s ON s.run_id = o.run_id JOIN test_runs t ON t.run_id = o.run_id
