"""Backtests of portfolios over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.metrics import returns_and_volatility
from barsmith.session import materialize

# Below this, a ticker counts as not moving at all and would take the whole portfolio.
LEAST_VOLATILITY = 1e-9


def monthly_weights(bars: DataFrame) -> DataFrame:
    """Per month's last market date: the tickers to hold, their close and 1/volatility.

    A ticker needs a bar on that date, a close above 0 and a volatility that is finite and above
    :data:`LEAST_VOLATILITY`.
    """
    month_ends = bars.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("date")).select("date")
    v = F.col("return_volatility_10d")
    usable = (F.col("close") > 0) & (v > LEAST_VOLATILITY) & (v < float("inf"))
    rows = returns_and_volatility(bars).join(month_ends, "date").where(usable)
    return rows.select(F.col("date").alias("bought"), "ticker", F.col("close").alias("_paid"), (1 / v).alias("_weight"))


def inverse_volatility_backtest(bars: DataFrame) -> DataFrame:
    """Daily value of a portfolio weighted by inverse volatility and rebalanced monthly.

    Shares bought at one rebalancing are held until the next, each worth its
    latest close; a month's end without any usable ticker changes nothing.
    Within a holding period every ticker's worth is independent of the others,
    so periods are valued in parallel and summed up by date.  Only then, with
    one row per market date left, are the periods chained.
    """
    held = materialize(monthly_weights(bars), "holdings")
    bought = held.groupBy("bought").agg(F.sum("_weight").alias("_total"), F.count(F.lit(1)).alias("holdings"))
    by_date = Window.orderBy("date")  # over one row per market date
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    market = bars.select("date").distinct().join(bought.withColumnRenamed("bought", "date"), "date", "left")
    traded = F.col("_total").isNotNull()
    calendar = materialize(
        market.select(
            "date",
            traded.alias("_traded"),
            F.last(F.when(traded, F.col("date")), ignorenulls=True).over(earlier).alias("bought"),
            F.last("_total", ignorenulls=True).over(earlier).alias("_total"),
            F.last("holdings", ignorenulls=True).over(by_date).alias("holdings"),
        ).where(F.col("holdings").isNotNull()),
        "calendar",
    )
    so_far = Window.partitionBy("ticker", "bought").orderBy("date")
    latest = F.coalesce(F.last("close", ignorenulls=True).over(so_far), F.col("_paid"))
    worth = (
        held.join(calendar.select("date", "bought", "_total"), "bought")
        .join(bars.select("ticker", "date", "close"), ["ticker", "date"], "left")
        .select("date", (F.col("_weight") / F.col("_total") * latest / F.col("_paid")).alias("_worth"))
        .groupBy("date")
        .agg(F.sum("_worth").alias("_growth"))
    )
    # The first date starts at 1; each later period starts at what the ones before it grew to.
    rows = calendar.join(worth, "date", "left").withColumn("_growth", F.coalesce("_growth", F.lit(1.0)))
    start = F.coalesce(F.product(F.when(F.col("_traded"), F.col("_growth"))).over(earlier), F.lit(1.0))
    valued = rows.select("date", "holdings", (start * F.col("_growth")).alias("value"))
    before = F.lag("value").over(by_date)
    return valued.select(
        "date",
        "holdings",
        "value",
        F.when(before != 0, F.col("value") / before - 1).alias("daily_return"),
        (F.col("value") / F.max("value").over(by_date) - 1).alias("drawdown"),
    )
