"""Monthly bars, bar versions, merge previews and metric differences on small made-up tables."""

from __future__ import annotations

import datetime as dt

from barsmith import jobs
from barsmith.operators import merge, metrics, polls, reports
from barsmith.schema import BATCH_COLUMNS
from tests.builders import T0, T1, bars_df

D = dt.date.fromisoformat
T2 = dt.datetime(2025, 2, 3)


def test_monthly_bars(spark):
    rows = [
        ("AAA", "2025-01-30", 10, 12, 9, 11, 5),
        ("AAA", "2025-01-31", 11, 15, 10, 10, 6),
        ("AAA", "2025-04-01", 20, 21, 8, 15, 7),
        ("aaa", "2025-04-01", 1, 1, 1, 0, 0),
        ("aaa", "2025-05-01", 1, 1, 1, 1, 0),
    ]
    got = sorted(tuple(r) for r in reports.monthly_bars(bars_df(spark, rows)).collect())
    assert got == [
        ("AAA", D("2025-01-01"), 2, 10.0, 15.0, 9.0, 10.0, 11, None),
        ("AAA", D("2025-04-01"), 1, 20.0, 21.0, 8.0, 15.0, 7, 0.5),
        ("aaa", D("2025-04-01"), 1, 1.0, 1.0, 1.0, 0.0, 0, None),
        ("aaa", D("2025-05-01"), 1, 1.0, 1.0, 1.0, 1.0, 0, None),
    ]


def test_bar_versions(spark):
    def poll(stamp, close, day="2025-01-06"):
        return bars_df(spark, [("AAA", day, 1, 9, 1, close, 5)], stamp).selectExpr("*", "curr_timestamp AS batch_ts")

    stored = bars_df(spark, [("AAA", "2025-01-06", 1, 9, 1, 2, 5)])
    accepted = poll(T0, 2).union(poll(T1, 3)).union(poll(T2, 2)).union(poll(T1, 4, "2025-01-07"))
    got = polls.bar_versions(polls.fold_polls(stored, accepted)).select("date", "version", "close", "valid_from", "valid_to")
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == [
        (D("2025-01-06"), 1, 2.0, None, T1),
        (D("2025-01-06"), 2, 3.0, T1, T2),
        (D("2025-01-06"), 3, 2.0, T2, None),
        (D("2025-01-07"), 1, 4.0, T1, None),
    ]


def test_merge_preview(spark):
    stored = bars_df(spark, [("AAA", f"2025-01-0{d}", 1, 9, 1, 2, 5) for d in (6, 7, 8)])
    batch = bars_df(spark, [("AAA", "2025-01-07", 1, 9, 1, 2, 5), ("AAA", "2025-01-08", 1, 9, 1, 3, 5), ("BBB", "2025-01-08", 1, 9, 1, 4, 5)], T1)
    got = merge.merge_preview(stored, batch.toDF(*BATCH_COLUMNS)).select("action", "ticker", "date", "old_close", "new_close")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("insert", "BBB", D("2025-01-08"), None, 4.0),
        ("leave", "AAA", D("2025-01-07"), 2.0, 2.0),
        ("update", "AAA", D("2025-01-08"), 2.0, 3.0),
    ]


def test_preview_of_unknown_poll_is_empty(spark, sf0001):
    rows = jobs.poll_merge_preview(spark, sf0001, "1990-01-01 00:00:00").collect()
    assert [(r.verdict, r.action, r.ticker) for r in rows] == [("empty", None, None)]


def test_metric_differences(spark):
    inf, nan = float("inf"), float("nan")

    def table(rows):
        schema = "curr_timestamp timestamp_ntz, date date, ticker string, avg_daily_price double, daily_return double, avg_return_7d double, avg_return_10d double, price_volatility_7d double, return_volatility_7d double, return_volatility_10d double"
        return spark.createDataFrame([(stamp, D("2025-01-06"), t, price, r, None, None, None, None, None) for t, stamp, price, r in rows], schema)

    old = table([("same", T0, 1e6, None), ("near", T0, 1e6, 0.1), ("gone", T0, 1.0, 1.0), ("inf", T0, inf, nan), ("null", T0, 1.0, None), ("stamp", T0, 1.0, 1.0)])
    new = table([("same", T0, 1e6, None), ("near", T0, 1e6 + 1e-4, 0.1 + 1e-12), ("come", T0, 1.0, 1.0), ("inf", T0, 5.0, nan), ("null", T0, 1.0, 0.0), ("stamp", T1, 2.0, 1.0)])
    got = {r.ticker: (r.change, r.differing) for r in metrics.metrics_diff(old, new).collect()}
    assert got == {
        "gone": ("removed", None),
        "come": ("added", None),
        "inf": ("changed", ["avg_daily_price"]),
        "null": ("changed", ["daily_return"]),
        "stamp": ("changed", ["curr_timestamp", "avg_daily_price"]),
    }
    assert metrics.metrics_diff(old, old).count() == 0
