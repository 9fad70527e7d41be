"""Rolling metrics on a made-up golden series with hand-checked values."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith.operators import metrics as M
from tests.builders import bars_df

# ticker, date, avg_daily_price, daily_return, avg_return_7d, avg_return_10d,
# price_volatility_7d, return_volatility_7d, return_volatility_10d
EXPECTED = [
    ("AAA", "2025-01-06", 99.25, None, None, None, None, None, None),
    ("AAA", "2025-01-07", 105.25, 0.1, 0.1, 0.1, 4.242641, None, None),
    ("AAA", "2025-01-08", 104.75, -0.1, 0.0, 0.0, 3.329164, 0.141421, 0.141421),
    ("AAA", "2025-01-09", 99.25, 0.0, 0.0, 0.0, 3.326034, 0.1, 0.1),
    ("AAA", "2025-01-10", 103.75, 0.090909, 0.022727, 0.022727, 2.970690, 0.093449, 0.093449),
    ("AAA", "2025-01-13", 99.25, -0.166667, -0.015152, -0.015152, 2.960856, 0.117148, 0.117148),
    ("AAA", "2025-01-14", 90.25, 0.0, -0.012626, -0.012626, 5.172040, 0.104963, 0.104963),
    ("AAA", "2025-01-15", 103.75, 0.3, 0.032035, 0.032035, 5.304984, 0.152129, 0.152129),
    ("AAA", "2025-01-16", 110.75, -0.111111, 0.001876, 0.014141, 6.360219, 0.157249, 0.149661),
    ("AAA", "2025-01-17", 117.25, 0.25, 0.051876, 0.040348, 8.693183, 0.174189, 0.160560),
    ("AAA", "2025-01-21", 123.75, -0.1, 0.037590, 0.026313, 11.265201, 0.183029, 0.157749),
    ("AAA", "2025-01-22", 121.25, 0.068376, 0.034371, 0.023151, 12.324965, 0.182130, 0.156420),
    ("BBB", "2025-01-06", 50.0, None, None, None, None, None, None),
    ("BBB", "2025-01-07", 50.0, 0.0, 0.0, 0.0, 0.0, None, None),
    ("BBB", "2025-01-08", 50.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("CCC", "2025-01-06", 10.5, None, None, None, None, None, None),
]
COLS = [
    "avg_daily_price",
    "daily_return",
    "avg_return_7d",
    "avg_return_10d",
    "price_volatility_7d",
    "return_volatility_7d",
    "return_volatility_10d",
]


def test_golden_series(spark):
    got = {(r.ticker, r.date.isoformat()): r for r in M.rolling_metrics(bars_df(spark)).collect()}
    assert len(got) == len(EXPECTED)
    for t, d, *values in EXPECTED:
        row = got[(t, d)]
        for c, want in zip(COLS, values):
            if want is None:
                assert row[c] is None, (t, d, c)
            else:
                assert row[c] == pytest.approx(want, abs=1e-6), (t, d, c)


def test_zero_close_gives_null_returns(spark):
    # Made-up bars with a zero close in the middle.
    rows = [("ZZZ", "2025-01-06", 10, 10, 10, 10, 1), ("ZZZ", "2025-01-07", 0, 0, 0, 0, 1), ("ZZZ", "2025-01-08", 5, 5, 5, 5, 1)]
    got = [r.daily_return for r in M.daily_returns(bars_df(spark, rows)).orderBy("date").collect()]
    assert got == [None, -1.0, None]


def test_input_order_and_partitioning_do_not_matter(spark):
    a = M.rolling_metrics(bars_df(spark)).orderBy("ticker", "date").collect()
    shuffled = bars_df(spark).repartition(5).orderBy("volume")
    b = M.rolling_metrics(shuffled).orderBy("ticker", "date").collect()
    assert a == b


def test_date_filter_after_metrics_keeps_history(spark):
    full = M.rolling_metrics(bars_df(spark))
    late = full.where("date >= '2025-01-21'").where("ticker = 'AAA'").orderBy("date").collect()
    assert late[0].return_volatility_10d == pytest.approx(0.157749, abs=1e-6)


def test_one_exchange_and_no_python_in_metrics_plan(spark):
    plan = M.rolling_metrics(bars_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_order_metrics_positions(spark):
    rows = M.order_metrics(M.rolling_metrics(bars_df(spark))).collect()
    assert [r.position for r in rows] == list(range(1, 17))
    assert (rows[0].ticker, rows[0].date) == ("AAA", dt.date(2025, 1, 22))
    assert (rows[-1].ticker, rows[-1].date) == ("CCC", dt.date(2025, 1, 6))


def test_ewm_matches_recursion(spark):
    df = bars_df(spark)
    got = {(r.ticker, r.date): r.ewm_volatility for r in M.ewm_return_volatility(df).collect()}
    rets = {(r.ticker, r.date): r.daily_return for r in M.daily_returns(df).collect()}
    for t in ("AAA", "BBB", "CCC"):
        v = None
        for key in sorted(k for k in rets if k[0] == t):
            r = rets[key]
            if r is not None:
                v = r * r if v is None else 0.94 * v + 0.06 * r * r
            want = None if v is None else v ** 0.5
            assert (got[key] is None) == (want is None)
            if want is not None:
                assert got[key] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_approx_quantiles_within_rank_error(spark, sf001):
    from barsmith import jobs

    got = {r.ticker: r for r in jobs.approx_return_quantiles(spark, sf001).collect()}
    rets = M.daily_returns(jobs.Tables(spark, sf001).bars()).where("daily_return is not null").collect()
    by_ticker = {}
    for r in rets:
        by_ticker.setdefault(r.ticker, []).append(r.daily_return)
    import math

    for t, values in by_ticker.items():
        values.sort()
        n = len(values)
        assert got[t].n_returns == n
        tol = max(1, 0.01 * n)
        for q, name in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            exact = math.ceil(q * n)
            v = got[t][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= tol, (t, name)
