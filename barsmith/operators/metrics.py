"""Per-ticker return and volatility metrics over the stored bar history.

All metrics are computed per ticker over its stored rows in date order.  The
frames count rows, not calendar days: gaps are not filled and a return spans
whatever gap precedes it.  Every function shares one ``ticker``/``date``
window, so Spark plans one shuffle by ticker and one sort for the whole set.
A ticker's group is bounded by its trading days (the key is unique), which
keeps each window task small however large the table grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.returns import simple_return, ticker_window
from barsmith.schema import KEY, METRIC_COLUMNS
from barsmith.session import shared_root

SHORT_WINDOW = 7
LONG_WINDOW = 10


def daily_returns(bars: DataFrame) -> DataFrame:
    """Previous close and simple return per stored bar.

    ``prev_close`` is the close of the ticker's previous stored row whatever
    the gap; ``daily_return`` is NULL on the first row and after a zero close.
    """
    w = ticker_window()
    return (
        bars.select("ticker", "date", "close")
        .withColumn("prev_close", F.lag("close").over(w))
        .withColumn("daily_return", simple_return("close", "prev_close"))
    )


def returns_and_volatility(bars: DataFrame, rows: int = LONG_WINDOW) -> DataFrame:
    """Close, return and its sample deviation over ``rows`` rows, for prices that come without the other bar fields."""
    frame = ticker_window().rowsBetween(-(rows - 1), Window.currentRow)
    deviation = F.stddev_samp("daily_return").over(frame).alias("return_volatility_10d")
    return daily_returns(bars).select("ticker", "date", "close", "daily_return", deviation)


def _with_price_and_return(bars: DataFrame) -> DataFrame:
    w = ticker_window()
    # The previous close is projected once and reused, so the plan holds one lag.
    return (
        bars.select("curr_timestamp", "date", "ticker", "open", "high", "low", "close")
        .withColumn("prev_close", F.lag("close").over(w))
        .select(
            "curr_timestamp",
            "date",
            "ticker",
            ((F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4).alias("avg_daily_price"),
            simple_return("close", "prev_close").alias("daily_return"),
        )
    )


def rolling_metrics(bars: DataFrame, short: int = SHORT_WINDOW, long: int = LONG_WINDOW) -> DataFrame:
    """Average price, daily return, and 7/10-row mean return and volatility.

    Means skip NULL returns (NULL when none is left); standard deviations are
    the sample form (NULL with fewer than two values).  Date filters belong
    after this function: filtering first would cut earlier rows out of the
    frames.
    """
    w = ticker_window()
    w_short = w.rowsBetween(-(short - 1), Window.currentRow)
    w_long = w.rowsBetween(-(long - 1), Window.currentRow)
    r = F.col("daily_return")
    return _with_price_and_return(bars).select(
        "curr_timestamp",
        "date",
        "ticker",
        "avg_daily_price",
        "daily_return",
        F.avg(r).over(w_short).alias("avg_return_7d"),
        F.avg(r).over(w_long).alias("avg_return_10d"),
        F.stddev_samp("avg_daily_price").over(w_short).alias("price_volatility_7d"),
        F.stddev_samp(r).over(w_short).alias("return_volatility_7d"),
        F.stddev_samp(r).over(w_long).alias("return_volatility_10d"),
    )


def order_metrics(metrics: DataFrame) -> DataFrame:
    """Metrics in report order (ticker ascending by bytes, newest date first).

    ``position`` is the 1-based place in that order, in which the rows come.
    """
    return with_ticker_date_position(metrics, "position", start=1).select(*METRIC_COLUMNS, "position")


def with_ticker_date_position(df: DataFrame, name: str, start: int = 0, ticker: str = "ticker", date: str = "date") -> DataFrame:
    """Sort by (ticker ascending, date descending) and number the rows consecutively.

    One distributed sort gives each partition a range of tickers and dates, so
    a row's number is its place in its partition plus the sizes of the
    partitions before.  The sorted rows are checkpointed: sorting them again
    could draw other ranges.  Only one count per partition reaches the driver.
    """
    shared_root(df.sparkSession)  # a local session gets its checkpoint folder here
    ordered = df.orderBy(F.col(ticker).asc(), F.col(date).desc())
    placed = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")).checkpoint()
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.min("_id").alias("first")).orderBy("_part").collect()
    shifts, before = {}, start
    for part in parts:
        shifts[part["_part"]] = before - part["first"]
        before += part["rows"]
    by_part = F.lit([shifts.get(i, 0) for i in range(max(shifts, default=0) + 1)]).cast("array<bigint>")
    return placed.withColumn(name, F.col("_id") + F.get(by_part, F.col("_part"))).drop("_part", "_id")


def latest_metrics_per_ticker(metrics: DataFrame) -> DataFrame:
    """The row of each ticker's greatest date, computed after the full history."""
    latest = metrics.groupBy("ticker").agg(F.max("date").alias("date"))
    return metrics.join(latest, ["ticker", "date"], "left_semi").select(*METRIC_COLUMNS)


def top_daily_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the ``k`` bars with the largest absolute return.

    Ties go to the ticker that sorts first by bytes.  Spark pushes the rank
    limit below the shuffle by date, so each map task ships at most ``k`` rows
    per date.
    """
    r = daily_returns(bars).where(F.col("daily_return").isNotNull())
    w = Window.partitionBy("date").orderBy(F.abs("daily_return").desc(), F.col("ticker").asc())
    return (
        r.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "ticker", "daily_return")
    )


def volatility_ranking(bars: DataFrame, on_date: Column | str | None = None) -> DataFrame:
    """Rank tickers by 10-row return volatility on one date (default: latest).

    The volatility is computed over the whole history before the date is
    picked.  One date holds one row per ticker, so the final ranking sorts a
    slice bounded by the number of symbols.
    """
    metrics = rolling_metrics(bars)
    if on_date is None:
        day = bars.select(F.max("date")).scalar()
    elif isinstance(on_date, str):
        day = F.lit(on_date).cast("date")
    else:
        day = on_date
    one_day = metrics.where((F.col("date") == day) & F.col("return_volatility_10d").isNotNull())
    w = Window.orderBy(F.col("return_volatility_10d").desc(), F.col("ticker").asc())
    return one_day.select(
        "ticker",
        "return_volatility_10d",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def daily_market_summary(bars: DataFrame) -> DataFrame:
    """Per date: bars, advancing and declining counts, mean return, volume."""
    w = ticker_window()
    with_ret = bars.select("ticker", "date", "close", "volume").withColumn(
        "daily_return", simple_return("close", F.lag("close").over(w))
    )
    r = F.col("daily_return")
    return with_ret.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(r > 0).alias("advancing"),
        F.count_if(r < 0).alias("declining"),
        F.avg(r).alias("mean_return"),
        F.sum("volume").cast("bigint").alias("total_volume"),
    )


def approx_return_quantiles(
    bars: DataFrame, quantiles: tuple[float, ...] = (0.05, 0.5, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Approximate 5/50/95% quantiles of each ticker's returns.

    ``percentile_approx`` merges partial sketches, so each ticker's history is
    summarised without gathering its returns in one place.  With the default
    accuracy the rank error is at most ``n / accuracy``.
    """
    r = daily_returns(bars).where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", list(quantiles), accuracy)
    return r.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q")).select(
        "ticker",
        "n_returns",
        *[F.col("_q")[i].alias(f"q{round(p * 100):02d}") for i, p in enumerate(quantiles)],
    )


# RiskMetrics-style decay for the exponentially weighted variance.
EWM_DECAY = 0.94


def ewm_return_volatility(bars: DataFrame, decay: float = EWM_DECAY, block: int | None = None) -> DataFrame:
    """Exponentially weighted volatility of each ticker's daily returns.

    The variance starts at the first return squared and then follows
    ``v = decay * v + (1 - decay) * r^2`` for each later return; a NULL return
    carries ``v`` forward.  Written out, ``v`` is a sum of squares weighted by
    powers of ``decay``, which a running sum gives.  As such powers leave the
    range of a double in long histories, returns are summed up in blocks of
    ``block``, and each finished block is passed on as one number.
    """
    block = block or max(1, int(100 / -math.log10(decay)))  # weights within a block span 100 decimal places
    w = ticker_window()
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col("daily_return")
    nth = F.count(r).over(so_far) - 1  # -1 before the first return
    rows = daily_returns(bars).select("ticker", "date", "daily_return", nth.alias("_nth"))
    rows = rows.withColumn("_block", F.floor(F.col("_nth") / block)).withColumn("_i", F.pmod("_nth", F.lit(block)))

    def faded(steps: Column) -> Column:
        return F.pow(F.lit(decay), steps)

    in_block = Window.partitionBy("ticker", "_block").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighted = r * r * F.when(F.col("_nth") == 0, 1.0).otherwise(1.0 - decay) * faded(-F.col("_i"))
    rows = rows.withColumn("_own", F.sum(weighted).over(in_block) * faded(F.col("_i")))
    finished = F.collect_list(F.when(r.isNotNull() & (F.col("_i") == block - 1), F.col("_own"))).over(so_far)
    earlier = F.slice(finished, F.lit(1), F.greatest(F.col("_block"), F.lit(0)).cast("int"))
    carried = F.aggregate(earlier, F.lit(0.0), lambda v, own: v * decay**block + own)
    variance = F.col("_own") + carried * faded(F.col("_i") + 1)
    return rows.select("ticker", "date", F.sqrt(variance).alias("ewm_volatility"))


# Metrics closer than this, absolutely or relatively, count as equal: summing order may shift last digits.
SAME_METRIC = 1e-9


def _same_metric(a: Column, b: Column) -> Column:
    """Equal, both NULL, or finite and close; NaN and infinities equal only themselves."""
    size = F.greatest(F.abs(a), F.abs(b))
    close = (size < float("inf")) & (F.abs(a - b) <= SAME_METRIC * F.greatest(size, F.lit(1.0)))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def metrics_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose metric rows differ between two versions of the metrics table.

    ``change`` is added, removed or changed; ``differing`` names the differing
    columns of changed rows.
    """
    columns = [c for c in METRIC_COLUMNS if c not in KEY]
    a = old.select(*KEY, F.lit(True).alias("_in_old"), *[F.col(c).alias(f"old_{c}") for c in columns])
    b = new.select(*KEY, F.lit(True).alias("_in_new"), *[F.col(c).alias(f"new_{c}") for c in columns])
    equal = {c: _same_metric(F.col(f"old_{c}"), F.col(f"new_{c}")) for c in columns}
    equal["curr_timestamp"] = F.col("old_curr_timestamp").eqNullSafe(F.col("new_curr_timestamp"))
    differing = F.array_compact(F.array(*[F.when(~equal[c], F.lit(c)) for c in columns]))
    change = F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed").otherwise("changed")
    rows = a.join(b, KEY, "full").withColumn("change", change).withColumn("differing", F.when(F.col("change") == "changed", differing))
    kept = rows.where((F.col("change") != "changed") | (F.size("differing") > 0))
    return kept.select(*KEY, "change", "differing", *[f"{side}_{c}" for c in columns for side in ("old", "new")])
