"""Backtests, forecasts, splits and weighted volatility against plain calculations on made-up bars."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import stdev

import pytest

from barsmith.operators import backtest, forecast, metrics, splits
from tests.builders import bars_df


def walks(tickers=4, days=200, seed=3):
    """Random closes on weekdays with gaps, a stretch without moves, and zero closes."""
    rng, rows = random.Random(seed), []
    for t in range(tickers):
        close = 50.0
        for i in range(days):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
            if day.weekday() > 4 or rng.random() < 0.1:
                continue
            close = max(1.0, close * (1 + rng.gauss(0, 0.01 * (t + 1)))) if i > 35 or t else 50.0
            shown = 0.0 if rng.random() < 0.02 else close
            rows.append((f"T{t}", day.isoformat(), shown, shown, shown, shown, 1))
    return rows


def volatilities(series):
    """{date: (return, volatility over ten rows)} of one ticker's {date: close}."""
    dates, out, returns = sorted(series), {}, []
    for i, day in enumerate(dates):
        before = series[dates[i - 1]] if i else 0
        returns.append((series[day] - before) / before if before else None)
        known = [r for r in returns[-10:] if r is not None]
        out[day] = (returns[-1], stdev(known) if len(known) > 1 else None)
    return out


def by_ticker(rows):
    out = {}
    for ticker, day, *_, close, _ in rows:
        out.setdefault(ticker, {})[dt.date.fromisoformat(day)] = close
    return out


def simulated(rows):
    """The backtest day by day with counted shares."""
    series = by_ticker(rows)
    vol = {t: volatilities(s) for t, s in series.items()}
    market = sorted({d for s in series.values() for d in s})
    latest, shares, out, greatest = {}, {}, [], 0.0
    for i, day in enumerate(market):
        latest.update({t: s[day] for t, s in series.items() if day in s})
        value = sum(n * latest[t] for t, n in shares.items()) if shares else 1.0
        if i + 1 == len(market) or market[i + 1].month != day.month:
            weights = {t: 1 / v[day][1] for t, v in vol.items() if day in v and series[t][day] > 0 and (v[day][1] or 0) > 1e-9}
            if weights:
                shares = {t: value * w / sum(weights.values()) / latest[t] for t, w in weights.items()}
        if shares:
            greatest = max(greatest, value)
            change = value / out[-1][2] - 1 if out and out[-1][2] else None
            out.append((day, len(shares), value, change, value / greatest - 1))
    return out


@pytest.mark.parametrize("rows", [walks(), walks(tickers=1, seed=8), [r for r in walks(seed=5) if r[1][:7] != "2024-03"]])
def test_backtest_equals_counted_shares(spark, rows):
    got = sorted(map(tuple, backtest.inverse_volatility_backtest(bars_df(spark, rows)).collect()))
    want = simulated(rows)
    assert len(got) == len(want) > 60
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[2:] == pytest.approx(w[2:], abs=1e-9), (g, w)


def test_backtest_without_usable_tickers_is_empty(spark):
    assert backtest.inverse_volatility_backtest(bars_df(spark, [])).count() == 0
    flat = [("AAA", f"2025-01-{d:02d}", 5, 5, 5, 5, 1) for d in range(1, 20)]
    assert backtest.inverse_volatility_backtest(bars_df(spark, flat)).count() == 0


@pytest.mark.parametrize("decay, block", [(0.94, None), (0.94, 7), (0.5, 1)])
def test_weighted_volatility_equals_its_recursion(spark, decay, block):
    rows, want = walks(), {}
    for ticker, series in by_ticker(rows).items():
        v = None
        for day, (r, _) in sorted(volatilities(series).items()):
            if r is not None:
                v = r * r if v is None else decay * v + (1 - decay) * r * r
            want[ticker, day] = None if v is None else math.sqrt(v)
    got = {(r.ticker, r.date): r.ewm_volatility for r in metrics.ewm_return_volatility(bars_df(spark, rows), decay, block).collect()}
    assert got == pytest.approx(want, abs=1e-12)


def test_positions_over_many_partitions(spark):
    rows = walks()
    got = metrics.with_ticker_date_position(bars_df(spark, rows).repartition(7), "n", start=5).collect()
    want = sorted(sorted(((r[0], dt.date.fromisoformat(r[1])) for r in rows), key=lambda r: r[1], reverse=True), key=lambda r: r[0])
    assert [(r.ticker, r.date) for r in got] == want
    assert [r.n for r in got] == list(range(5, 5 + len(rows)))
    assert metrics.with_ticker_date_position(bars_df(spark, []), "n").count() == 0


def test_splits_leave_returns_alone(spark):
    rows = [("AAA", "2025-01-06", 100), ("AAA", "2025-01-07", 55), ("AAA", "2025-01-10", 20), ("BBB", "2025-01-07", 9)]
    traded = bars_df(spark, [(t, d, c, c, c, c, 1) for t, d, c in rows])
    # 2-for-1 on a traded day, 3-for-1 on a day without a bar, and one that is still to come.
    events = [("AAA", "2025-01-07", 2), ("AAA", "2025-01-08", 3), ("AAA", "2025-02-01", 10), ("CCC", "2025-01-07", 2)]
    listed = spark.createDataFrame([(t, dt.date.fromisoformat(d), r) for t, d, r in events], "ticker string, date date, ratio int")
    got = {(r.ticker, r.date.day): r for r in splits.split_adjusted_metrics(traded, listed).collect()}
    assert {k: (r.traded_close, r.adjusted_close) for k, r in got.items()} == {
        ("AAA", 6): (100, pytest.approx(100 / 6)),
        ("AAA", 7): (55, pytest.approx(55 / 3)),
        ("AAA", 10): (20, 20),
        ("BBB", 7): (9, 9),
    }
    assert [got["AAA", d].daily_return for d in (6, 7, 10)] == [None, pytest.approx(0.1), pytest.approx(60 / 55 - 1)]
    assert got["AAA", 10].return_volatility_10d == pytest.approx(stdev([0.1, 60 / 55 - 1]))


def test_forecast_beats_last_volatility_and_looks_back_only(spark, tmp_path):
    rows = walks(tickers=6, days=500)
    bars = bars_df(spark, rows)
    last = forecast.default_last_day(bars)
    days = sorted({r[1] for r in rows})
    assert last.isoformat() == days[math.ceil(0.75 * len(days)) - 1]
    forecast.train(bars.where(bars.date <= last), str(tmp_path / "model"))
    made = forecast.forecast(bars, str(tmp_path / "model")).where(bars.date > last).persist()
    errors = forecast.mean_errors(made).first()
    assert errors["forecast"] < errors["last_volatility"]
    got = {(r.ticker, r.date): r for r in made.collect()}
    for ticker, series in by_ticker(rows).items():
        vol, dates = volatilities(series), sorted(series)
        for i, day in enumerate(dates):
            if day > last:
                ahead = [vol[d][0] for d in dates[i + 1 : i + 11] if vol[d][0] is not None]
                row = got[ticker, day]
                assert row.return_volatility_10d == pytest.approx(vol[day][1]) and row.forecast >= 0
                assert row.actual == (pytest.approx(stdev(ahead)) if i + 10 < len(dates) else None)
    # Bars after a date don't change its forecast.
    cut = sorted(d for _, d in got)[len(got) // 2]
    for r in forecast.forecast(bars.where(bars.date <= cut), str(tmp_path / "model")).where(bars.date == cut).collect():
        assert r.forecast == pytest.approx(got[r.ticker, r.date].forecast)


def test_forecast_without_history_repeats_the_last_volatility(spark, tmp_path):
    bars = bars_df(spark)  # no ticker has eleven rows after two returns
    forecast.train(bars, str(tmp_path / "model"))
    rows = forecast.forecast(bars, str(tmp_path / "model")).collect()
    assert len(rows) == 16 and all(r.forecast == r.return_volatility_10d for r in rows)
