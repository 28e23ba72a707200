"""Comparison of a Spark result with an expected result, as unordered row sets."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(v):
    v = _norm(v)
    if v is None:
        return (0, 0.0, "")
    if isinstance(v, bool):
        return (1, float(v), "")
    if isinstance(v, (int, float)):
        return (2, float(v), "")
    return (3, 0.0, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        n = 10 if (type(a).__name__ == "date" or type(b).__name__ == "date") else 19
        return str(a)[:n] == str(b)[:n]
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys=None,
                     rel: float = 1e-7) -> None:
    """Same columns (names and order) and the same rows, matched by ``keys`` or whole rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(actual.columns)
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    a = sorted(rows_of(actual), key=lambda r: [_key(r[i]) for i in idx])
    e = sorted(rows_of(expected), key=lambda r: [_key(r[i]) for i in idx])
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert close(x, y, rel), f"column {c}: {x!r} != {y!r}\n actual {ra}\n expected {re_}"
