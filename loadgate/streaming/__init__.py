"""Structured Streaming jobs over request logs and summaries as they arrive.

Every job first drops lines it has already seen, with native streaming
state keyed by (run_id, seq) (RocksDB-backed, restored from the checkpoint),
so a restart neither loses nor repeats lines.  Then:

* Order-independent results use streaming sinks directly: the clean sample
  table and quarantine (file sinks), run progress and 5xx alerts
  (streaming aggregates with idempotent per-batch writes).
* Results built from mergeable pieces stage small per-batch partials under
  run_id/batch_id -- per-label server errors and first line for the gate,
  value histograms for label statistics -- and recompute only the runs a
  batch touched from those partials.
* Results that depend on log order (late-row windows) stage the distinct
  lines of the batch.  A run whose new lines all come after what it staged
  before needs only a carried latest start, and its window counts merge by
  addition; a run with lines out of order is recomputed from its staged
  lines, superseding its earlier partials.

A replayed batch rewrites the same staged partition, and each touched run's
result is replaced or superseded as a whole, so results do not depend on batch
boundaries, arrival order or restarts.
"""
