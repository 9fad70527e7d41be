"""Small hand-built inputs shared by the unit tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from barsmith.schema import BARS_SCHEMA, REPLAY_LINES_SCHEMA, RESPONSES_SCHEMA, WATCHLIST_SCHEMA

T0 = dt.datetime(2025, 2, 1)
T1 = dt.datetime(2025, 2, 2)

# Made-up golden series: AAA crosses two weekends and a holiday, BBB is
# constant with zero volume, CCC has one row and a volume above 32 bits.
GOLDEN = [
    ("AAA", "2025-01-06", 98, 102, 97, 100, 1000),
    ("AAA", "2025-01-07", 100, 112, 99, 110, 1100),
    ("AAA", "2025-01-08", 110, 112, 98, 99, 1200),
    ("AAA", "2025-01-09", 99, 101, 98, 99, 1300),
    ("AAA", "2025-01-10", 99, 110, 98, 108, 1400),
    ("AAA", "2025-01-13", 108, 110, 89, 90, 1500),
    ("AAA", "2025-01-14", 90, 92, 89, 90, 1600),
    ("AAA", "2025-01-15", 90, 119, 89, 117, 1700),
    ("AAA", "2025-01-16", 117, 119, 103, 104, 1800),
    ("AAA", "2025-01-17", 104, 132, 103, 130, 1900),
    ("AAA", "2025-01-21", 130, 132, 116, 117, 2000),
    ("AAA", "2025-01-22", 117, 127, 116, 125, 2100),
    ("BBB", "2025-01-06", 50, 50, 50, 50, 0),
    ("BBB", "2025-01-07", 50, 50, 50, 50, 0),
    ("BBB", "2025-01-08", 50, 50, 50, 50, 0),
    ("CCC", "2025-01-06", 10, 12, 9, 11, 3000000000),
]


def bar(ticker, day, o, h, lo, c, v, stamp=T0):
    return (dt.date.fromisoformat(day), ticker, float(o), float(h), float(lo), float(c), int(v), stamp)


def bars_df(spark, rows=None, stamp=T0):
    rows = GOLDEN if rows is None else rows
    return spark.createDataFrame([bar(*r, stamp=stamp) for r in rows], BARS_SCHEMA)


def series_body(entries, extra=None) -> str:
    """A made-up API body holding ``entries`` [(date, o, h, l, c, v)] as text fields."""
    parts = []
    for d, o, h, lo, c, v in entries:
        fields = {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. volume": v}
        fields = {k: (str(x) if x is not None else None) for k, x in fields.items()}
        fields = {k: x for k, x in fields.items() if x is not None}
        parts.append(f"{json.dumps(d)}: {json.dumps(fields)}")
    body = '{"Meta Data": {"2. Symbol": "IGNORED"}, "Time Series (Daily)": {' + ", ".join(parts) + "}"
    if extra:
        body += ", " + extra
    return body + "}"


def responses_df(spark, rows):
    """rows: (response_id, ticker, batch_ts, landed_ts, status, body)."""
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def watchlist_df(spark, active=("AAA", "BBB", "CCC"), inactive=()):
    rows = [(t, "EAST", dt.date(2020, 1, 1), True) for t in active]
    rows += [(t, "EAST", dt.date(2020, 1, 1), False) for t in inactive]
    return spark.createDataFrame(rows, WATCHLIST_SCHEMA)


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, REPLAY_LINES_SCHEMA)
