"""Reports over the stored bars and the watchlist.

These read the keyed bar history and answer operational questions: how far
each series reaches, where it has holes, which bars break price logic, and
which requested symbols have stopped advancing.  Per-ticker steps use one
window by ticker; per-date and per-ticker totals are grouped aggregates that
combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.returns import simple_return, ticker_window
from barsmith.sources.responses import requested_symbols

# A hole longer than a weekend with a holiday: more than 4 calendar days.
GAP_DAYS = 4
# A requested symbol is stale when its last bar is more than 7 days old.
STALE_DAYS = 7


def scan_bars(bars: DataFrame) -> DataFrame:
    """The whole stored history, eight columns, no filter."""
    return bars.select("date", "ticker", "open", "high", "low", "close", "volume", "curr_timestamp")


def _with_prev_date(bars: DataFrame) -> DataFrame:
    return bars.select("ticker", "date").withColumn("prev_date", F.lag("date").over(ticker_window()))


def bar_gaps(bars: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Consecutive stored rows of a ticker more than ``gap_days`` apart."""
    g = _with_prev_date(bars).withColumn("gap_days", F.datediff("date", "prev_date"))
    return g.where(F.col("gap_days") > gap_days).select(
        "ticker", "prev_date", "date", F.col("gap_days").cast("int").alias("gap_days")
    )


def ticker_coverage(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per stored ticker: span, bar count, largest gap and whether requested."""
    g = _with_prev_date(bars).withColumn("_gap", F.datediff("date", "prev_date"))
    per_ticker = g.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    requested = requested_symbols(watchlist).withColumn("_requested", F.lit(True))
    return per_ticker.join(requested, "ticker", "left").select(
        "ticker",
        "first_date",
        "last_date",
        "n_bars",
        "max_gap_days",
        F.coalesce("_requested", F.lit(False)).alias("requested"),
    )


def price_sanity_report(bars: DataFrame) -> DataFrame:
    """One row per stored bar and price-logic issue that applies to it."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    ordered = h >= lo
    issues = F.array(
        F.when(h < lo, F.lit("high_below_low")),
        F.when(ordered & ((o < lo) | (o > h)), F.lit("open_outside")),
        F.when(ordered & ((c < lo) | (c > h)), F.lit("close_outside")),
        F.when((o == 0) | (h == 0) | (lo == 0) | (c == 0), F.lit("zero_price")),
        F.when(F.col("volume") == 0, F.lit("zero_volume")),
    )
    return bars.select(
        "date", "ticker", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")
    )


def stale_tickers(watchlist: DataFrame, bars: DataFrame, days: int = STALE_DAYS) -> DataFrame:
    """Requested symbols without bars, or whose last bar trails the newest date
    in the table by more than ``days``."""
    newest = bars.select(F.max("date")).scalar()
    last = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    behind = requested_symbols(watchlist).join(last, "ticker", "left").withColumn(
        "days_behind", F.datediff(newest, F.col("last_date")).cast("int")
    )
    return behind.where(F.col("last_date").isNull() | (F.col("days_behind") > days)).select(
        "ticker", "last_date", "days_behind"
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar month, with its return on the ticker's previous stored month.

    Days combine map-side, so the shuffle carries months; the return is NULL
    in a ticker's first month and after a zero close.
    """
    months = bars.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
    )
    previous = F.lag("close").over(ticker_window(order="month"))
    return months.withColumn("monthly_return", simple_return("close", previous))
