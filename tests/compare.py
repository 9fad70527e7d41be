"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime
import math

import pandas as pd

REL = 1e-6
ABS = 1e-9


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        t = v.tolist()
        return tuple(t) if isinstance(t, list) else _norm(t)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= max(ABS, REL * max(abs(a), abs(b)))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, key: list[str] | None = None) -> None:
    """Both frames hold the same multiset of rows (floats within tolerance)."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    order = key or [c for c in cols if not pd.api.types.is_float_dtype(left[c])]
    idx = [cols.index(c) for c in order]
    lrows = sorted(rows_of(left, cols), key=lambda r: _key([r[i] for i in idx]))
    rrows = sorted(rows_of(right, cols), key=lambda r: _key([r[i] for i in idx]))
    for a, b in zip(lrows, rrows):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n{a}\n{b}"
