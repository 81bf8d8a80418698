-- Output keys stamped from the trigger time in UTC.
SELECT run_id, strftime(triggered_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS stamp,
       'perf/' || suite || '/' || suite || '_' || strftime(triggered_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || '.csv' AS summary_key,
       'comparison/compare-output_' || strftime(triggered_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') || '.xlsx' AS report_key
FROM test_runs
