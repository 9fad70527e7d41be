"""Prices restated after stock splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.metrics import returns_and_volatility
from barsmith.schema import KEY


def split_adjusted_metrics(traded: DataFrame, splits: DataFrame) -> DataFrame:
    """Traded and adjusted close of every bar, with return and 10-row volatility of the adjusted ones.

    ``traded`` has ``date, ticker, close``; ``splits`` has ``ticker, date,
    ratio``, where a ratio of 2 gives two shares for one, from that date on.
    A split may fall on a day without a bar.  Closes are stated in shares of
    the ticker's newest bar, so splits after that bar don't count yet.
    """
    event = F.struct("date", F.col("ratio").cast("double").alias("ratio"))
    events = splits.groupBy("ticker").agg(F.collect_list(event).alias("_events"))  # a company splits a few times
    rows = traded.select(*KEY, "close").join(events, "ticker", "left")
    rows = rows.withColumn("_newest", F.max("date").over(Window.partitionBy("ticker")))
    later = F.filter("_events", lambda e: (e.date > F.col("date")) & (e.date <= F.col("_newest")))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, e: product * e.ratio), F.lit(1.0))
    adjusted = rows.withColumn("_adjusted", F.col("close") / factor)
    metrics = returns_and_volatility(adjusted.select(*KEY, F.col("_adjusted").alias("close"))).withColumnRenamed("close", "adjusted_close")
    return traded.select(*KEY, F.col("close").alias("traded_close")).join(metrics, KEY).select(
        *KEY, "traded_close", "adjusted_close", "daily_return", "return_volatility_10d"
    )
