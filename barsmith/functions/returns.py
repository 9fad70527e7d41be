"""Return arithmetic on a ticker's rows in date order."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window(partition: str = "ticker", order: str = "date") -> WindowSpec:
    """Rows of one series in time order; every rolling metric uses it."""
    return Window.partitionBy(partition).orderBy(order)


def simple_return(close: Column | str, prev_close: Column | str) -> Column:
    """``(close - prev) / prev``; NULL without a previous close or after a zero one.

    Written as a difference over the previous close, not ``close / prev - 1``,
    which rounds differently.
    """
    close = F.col(close) if isinstance(close, str) else close
    prev = F.col(prev_close) if isinstance(prev_close, str) else prev_close
    return F.when(prev != 0, (close - prev) / prev)


def with_daily_return(bars, partition: str = "ticker", order: str = "date", close: str = "close"):
    """Add ``prev_close`` and ``daily_return`` over each series."""
    w = ticker_window(partition, order)
    return bars.withColumn("prev_close", F.lag(close).over(w)).withColumn(
        "daily_return", simple_return(close, "prev_close")
    )
