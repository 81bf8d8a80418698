-- Typed summary rows: parsed error %, NaN as null, Total and repeat flags.
SELECT run_id, suite, object_key, seq, label, label = 'Total' AS is_total,
       count(*) OVER (PARTITION BY object_key, label) > 1 AS dup_label, samples, error_count,
       CASE WHEN regexp_full_match(trim(replace(error_pct, '%', '')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(replace(error_pct, '%', '')) AS DOUBLE) END AS error_pct,
       CASE WHEN isnan(mean_ms) THEN NULL ELSE mean_ms END AS mean_ms,
       CASE WHEN isnan(min_ms) THEN NULL ELSE min_ms END AS min_ms,
       CASE WHEN isnan(max_ms) THEN NULL ELSE max_ms END AS max_ms,
       CASE WHEN isnan(p90_ms) THEN NULL ELSE p90_ms END AS p90_ms,
       CASE WHEN isnan(p95_ms) THEN NULL ELSE p95_ms END AS p95_ms,
       CASE WHEN isnan(p99_ms) THEN NULL ELSE p99_ms END AS p99_ms,
       CASE WHEN isnan(throughput) THEN NULL ELSE throughput END AS throughput,
       CASE WHEN isnan(received_kb_s) THEN NULL ELSE received_kb_s END AS received_kb_s,
       CASE WHEN isnan(sent_kb_s) THEN NULL ELSE sent_kb_s END AS sent_kb_s
FROM run_summaries
