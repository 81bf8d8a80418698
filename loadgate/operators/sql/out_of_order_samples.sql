-- Samples that started more than a minute before the latest end of earlier lines.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
h AS (SELECT run_id, seq, start_ms,
             max(start_ms + elapsed_ms) OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
      FROM v)
SELECT run_id, seq, start_ms, horizon - start_ms AS lag_ms FROM h
WHERE horizon IS NOT NULL AND start_ms < horizon - 60000
