-- Per suite, failures by first message line with digit runs masked.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT suite,
       regexp_replace(regexp_replace(regexp_extract(failure_message, '^[^\r\n]*'), '^\s+|\s+$', '', 'g'), '[0-9]+', '#', 'g') AS message_key,
       count(*) AS failures, count(DISTINCT run_id) AS runs, min(label) AS example_label
FROM v WHERE NOT success AND failure_message IS NOT NULL
GROUP BY ALL
