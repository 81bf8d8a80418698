-- Clean sample table: distinct valid lines with a duration >= 0.
SELECT DISTINCT * FROM request_samples
WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL AND elapsed_ms >= 0
