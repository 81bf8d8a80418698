"""DataFrame -> DataFrame operators, keyed by ``(suite, run_id)``."""
