-- Final output of the streaming dedup: every distinct log line, valid or not.
SELECT DISTINCT * FROM request_samples
