"""Drawdowns, beta and correlations on made-up bars with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import pytest

from barsmith.operators import risk
from tests.builders import bars_df


def closes(ticker, *values, first=6):
    return [(ticker, f"2025-01-{first + i:02d}", v, v, v, v, 1) for i, v in enumerate(values)]


def test_correlation_uses_common_dates_only(spark):
    # DDD moves like AAA, BBB against it, CCC never; EEE shares one return date with each.
    rows = closes("AAA", 100, 110, 99, 108.9) + closes("DDD", 10, 11, 9.9, 10.89) + closes("BBB", 100, 90, 99, 89.1)
    rows += closes("CCC", 5, 5, 5, 5) + closes("EEE", 7, 8, first=8)
    got = {(r.ticker_a, r.ticker_b): (r.n_dates, r.correlation) for r in risk.return_correlations(bars_df(spark, rows)).collect()}
    assert set(got) == {("AAA", "BBB"), ("AAA", "CCC"), ("AAA", "DDD"), ("BBB", "CCC"), ("BBB", "DDD"), ("CCC", "DDD")}
    assert got["AAA", "DDD"] == (3, pytest.approx(1.0)) and got["AAA", "BBB"] == (3, pytest.approx(-1.0))
    assert got["AAA", "CCC"] == (3, None)


def test_correlations_of_tickers_in_different_blocks(spark, monkeypatch):
    # 30 made-up tickers with gaps, one of them steady for most dates, against a plain calculation.
    rng = random.Random(5)
    rows, returns = [], {}
    for t in range(30):
        name, close = f"T{t:02d}", 100.0
        for day in sorted(rng.sample(range(1, 29), 14)):
            before, close = close, 7.0 if t == 3 and day > 6 else round(close * rng.uniform(0.9, 1.1), 4)
            rows.append((name, f"2025-01-{day:02d}", close, close, close, close, 1))
            if name in returns:
                returns[name][day] = (close - before) / before
            returns.setdefault(name, {})
    expected = {}
    for a, b in itertools.combinations(sorted(returns), 2):
        days = sorted(returns[a].keys() & returns[b].keys())
        x, y = [returns[a][d] for d in days], [returns[b][d] for d in days]
        if len(days) >= 2:
            expected[a, b] = (len(days), None if len(set(x)) == 1 or len(set(y)) == 1 else pytest.approx(statistics.correlation(x, y), abs=1e-9))
    monkeypatch.setattr(risk, "BLOCK_TICKERS", 8)
    result = risk.return_correlations(bars_df(spark, rows))
    assert {(r.ticker_a, r.ticker_b): (r.n_dates, r.correlation) for r in result.collect()} == expected
    # Returns never meet date by date: that would make a row per pair and date.
    assert "SortMergeJoin" not in result._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in result._jdf.queryExecution().executedPlan().toString()


def test_risk_report(spark):
    # AAA falls by a half twice from the same peak; BBB has a single row.
    rows = closes("AAA", 100, 200, 100, 200, 100, 150) + closes("BBB", 50)
    got = {r.ticker: r for r in risk.ticker_risk_report(bars_df(spark, rows)).collect()}
    a, b = got["AAA"], got["BBB"]
    assert (a.n_returns, a.total_return, a.max_drawdown) == (5, 0.5, -0.5)
    assert (a.peak_date, a.trough_date) == (dt.date(2025, 1, 7), dt.date(2025, 1, 8))
    assert a.beta == pytest.approx(1.0)  # alone with returns, it is the market
    assert (b.n_returns, b.total_return, b.max_drawdown, b.peak_date, b.beta) == (0, 0.0, 0.0, dt.date(2025, 1, 6), None)
