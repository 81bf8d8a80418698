"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "replace") and hasattr(a, "tzinfo") and getattr(a, "tzinfo", None):
        a = a.replace(tzinfo=None)
    if hasattr(b, "replace") and hasattr(b, "tzinfo") and getattr(b, "tzinfo", None):
        b = b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    columns = columns or list(expected.columns)
    got = sorted(rows_of(actual, columns), key=_key)
    want = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n got {g}\nwant {w}"
