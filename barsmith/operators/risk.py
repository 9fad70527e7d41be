"""Portfolio risk over the stored history: drawdowns, market beta and correlations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.returns import ticker_window
from barsmith.operators.metrics import daily_returns

BLOCK_TICKERS = 1024
BLOCK_DAYS = 1024  # dates in one matrix product
LEAST_SPREAD = 1e-3  # share of the squares below which sums are too coarse


def _varies(c: str):
    return F.min(c) < F.max(c)


def return_correlations(bars: DataFrame) -> DataFrame:
    """Pearson correlation of daily returns for every two tickers with two or more common dates.

    The result itself has a row per pair.  Each ticker's returns travel as one
    row, tickers are dealt into blocks, and every two blocks meet in one task, which
    gets the sums of all their pairs from matrix products.  No row per
    pair and date is made, and a task holds two blocks whatever the number of tickers.
    ``correlation`` is NULL when one side's returns are all equal.
    """
    known = F.col("daily_return").isNotNull() & F.col("date").isNotNull() & F.col("ticker").isNotNull()
    dated = F.sort_array(F.collect_list(F.struct("date", "daily_return")))
    series = daily_returns(bars).where(known).groupBy("ticker").agg(dated.alias("_dated"))
    blocks = bars.agg(F.ceil(F.count_distinct("ticker") / BLOCK_TICKERS).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("ticker"), F.col("_blocks")).cast("int")
    dealt = series.crossJoin(F.broadcast(blocks)).withColumn("_block", block)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    met = dealt.select(
        F.least("_block", "_other").alias("_low"),
        F.greatest("_block", "_other").alias("_high"),
        "_block",
        "ticker",
        F.col("_dated.date").alias("_dates"),
        F.col("_dated.daily_return").alias("_returns"),
    )
    result = "ticker_a string, ticker_b string, n_dates bigint, correlation double"
    return met.groupBy("_low", "_high").applyInArrow(_block_correlations, result)


def _block_correlations(rows: pa.Table) -> pa.Table:
    """Correlations of all pairs between two blocks of tickers, or within one."""
    rows = rows.sort_by("ticker").combine_chunks()
    low, high, block = (rows[c].to_numpy() for c in ("_low", "_high", "_block"))
    lengths = pc.list_value_length(rows["_dates"]).to_numpy()
    owner = np.repeat(np.arange(len(rows)), lengths)
    days, day = np.unique(pc.list_flatten(rows["_dates"]).cast("int32").to_numpy(), return_inverse=True)
    returns = pc.list_flatten(rows["_returns"]).to_numpy()
    ends = np.cumsum(lengths)
    each = [(day[e - n : e], returns[e - n : e]) for e, n in zip(ends, lengths)]
    flat = np.array([(r == r[0]).all() for _, r in each])
    # Sums of returns less their ticker's mean lose no digits to it.
    with np.errstate(all="ignore"):
        centred = returns - (np.bincount(owner, returns, len(rows)) / lengths)[owner]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        n, sum_a, sum_b, square_a, square_b, product = _pair_sums(owner, day, centred, len(rows), len(days), left, right)
        wanted = n >= 2
        if low[0] == high[0]:
            wanted &= left[:, None] < right[None, :]
        i, j = np.nonzero(wanted)
        n, sum_a, sum_b, square_a, square_b, product = (s[i, j] for s in (n, sum_a, sum_b, square_a, square_b, product))
        a, b = left[i], right[j]
        spread_a, spread_b = square_a - sum_a * sum_a / n, square_b - sum_b * sum_b / n
        correlation = (product - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
        sure = (spread_a > LEAST_SPREAD * square_a) & (spread_b > LEAST_SPREAD * square_b) & np.isfinite(correlation)
        defined = ~(flat[a] | flat[b])
        for k in np.flatnonzero(defined & ~sure):
            correlation[k], defined[k] = _pair_correlation(*each[a[k]], *each[b[k]])
    bounded = np.fmax(-1.0, np.fmin(1.0, correlation))
    names = rows["ticker"].combine_chunks()
    columns = [names.take(pa.array(np.minimum(a, b))), names.take(pa.array(np.maximum(a, b))), pa.array(np.rint(n).astype(np.int64)), pa.array(bounded, mask=~defined)]
    return pa.table(columns, names=["ticker_a", "ticker_b", "n_dates", "correlation"])


def _pair_sums(owner, day, values, tickers: int, days: int, left, right) -> list[np.ndarray]:
    """Over the common dates of each pair: their number, sums and sums of squares of both sides, and of products.

    A date given twice for a ticker counts twice.
    """
    totals = [np.zeros((len(left), len(right))) for _ in range(6)]
    for first in range(0, days, BLOCK_DAYS):
        here = (day >= first) & (day < first + BLOCK_DAYS)
        place, v = owner[here] * BLOCK_DAYS + day[here] - first, values[here]
        count, total, square = (np.bincount(place, w, tickers * BLOCK_DAYS).reshape(tickers, -1) for w in (np.ones(len(v)), v, v * v))
        sides = [(count, count), (total, count), (count, total), (square, count), (count, square), (total, total)]
        for sums, (x, y) in zip(totals, sides):
            sums += x[left] @ y[right].T
    return totals


def _pair_correlation(days_a, a, days_b, b) -> tuple[float, bool]:
    """Correlation of one pair from its returns themselves, and whether it is defined."""
    start = np.searchsorted(days_b, days_a, "left")
    times = np.searchsorted(days_b, days_a, "right") - start
    a = np.repeat(a, times)
    b = b[np.repeat(start - np.cumsum(times) + times, times) + np.arange(len(a))]
    if (a == a[0]).all() or (b == b[0]).all():
        return 0.0, False
    a, b = a - a.mean(), b - b.mean()
    size = np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())
    return ((a * b).sum() / size, True) if size != 0 else (0.0, False)


def ticker_risk_report(bars: DataFrame) -> DataFrame:
    """Per ticker: total return, worst drawdown with its dates, and beta against the stored market.

    The market's return of a date is the mean of all tickers' returns.  A
    drawdown is measured from the greatest close so far; ``trough_date`` is
    the first row with the worst one, ``peak_date`` the first with its peak.
    """
    w = ticker_window()
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    returns = daily_returns(bars)
    market = returns.groupBy("date").agg(F.avg("daily_return").alias("_market"))
    rows = (
        returns.withColumn("_peak", F.max("close").over(so_far))
        .withColumn("_before", F.lag("_peak").over(w))
        .withColumn("_rises", F.col("_before").isNull() | (F.col("_peak") > F.col("_before")))
        .withColumn("peak_date", F.last(F.when(F.col("_rises"), F.col("date")), ignorenulls=True).over(so_far))
        .withColumn("max_drawdown", F.when(F.col("_peak") == 0, 0.0).otherwise(F.try_divide("close", "_peak") - 1))
        .join(market, "date")
        .withColumn("_market", F.when(F.col("daily_return").isNotNull(), F.col("_market")))
    )
    per_ticker = rows.groupBy("ticker").agg(
        F.count("daily_return").alias("n_returns"),
        (F.try_divide(F.max_by("close", "date"), F.min_by("close", "date")) - 1).alias("total_return"),
        F.min(F.struct("max_drawdown", F.col("date").alias("trough_date"), "peak_date")).alias("_worst"),
        F.when(_varies("_market"), F.try_divide(F.covar_samp("daily_return", "_market"), F.var_samp("_market"))).alias("beta"),
    )
    worst = [F.col(f"_worst.{c}").alias(c) for c in ("max_drawdown", "peak_date", "trough_date")]
    return per_ticker.select("ticker", "n_returns", "total_return", *worst, "beta")
