-- Per run and label: samples per power-of-two latency bucket.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
b AS (SELECT run_id, label,
             CASE WHEN elapsed_ms <= 1 THEN 0 ELSE CAST(pow(2, length(bin(elapsed_ms)) - 1) AS BIGINT) END AS bucket_lo
      FROM v)
SELECT run_id, label, bucket_lo, CASE WHEN bucket_lo = 0 THEN 2 ELSE bucket_lo * 2 END AS bucket_hi,
       count(*) AS samples
FROM b GROUP BY ALL
