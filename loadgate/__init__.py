"""loadgate: load-test analytics on Spark.

Raw request logs become per-label statistics, releases are compared with the
run before them, and every label and run gets a PASS/FAIL verdict.  Every table
carries ``(suite, run_id)`` so one job handles a whole run history.

Sub-packages:

* ``sources``   -- readers and writers for logs, summaries, archives, listings
* ``functions`` -- column expressions (parsing, rounding, bands, keys)
* ``operators`` -- DataFrame -> DataFrame building blocks and reports
* ``plans``     -- end-to-end batch jobs that read inputs and write outputs
* ``streaming`` -- Structured Streaming versions of ingest and gating
"""

__version__ = "0.1.0"
