"""Gate policy: which codes are server errors and where the limits sit.

The defaults: codes 500-503 count as server errors (504 does not), a label
passes when it has none and its 90th percentile deviation is at least -10 %,
and a run passes the strict verdict when its error percentage and its
server-error total are both at most 1.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class GatePolicy:
    # Response codes counted as server errors, compared as exact text.
    server_error_codes: tuple = ("500", "501", "502", "503")
    # A label passes when its unrounded deviation is at least this (percent).
    deviation_threshold: float = -10.0
    # Run-level limits of both verdicts.
    max_error_pct: float = 1.0
    max_server_errors: int = 1


DEFAULT_POLICY = GatePolicy()
