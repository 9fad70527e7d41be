"""Reports over landed responses: arrival order, re-deliveries, corrections.

Responses are the largest input and carry large bodies, so these operators
group by small columns (stamps, ids, a content fingerprint) and touch bodies
only for the rows that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.schema import VALUES
from barsmith.sources.responses import (
    body_fingerprint,
    cast_fields,
    classify_responses,
    explode_series,
    requested_symbols,
    usable,
)


def _day(c: str):
    """Days since the epoch of a zone-less stamp's calendar date."""
    return F.unix_date(F.col(c).cast("date"))


def late_landings(responses: DataFrame) -> DataFrame:
    """Responses that landed after a newer poll of the same ticker had landed.

    ``overtaken`` counts responses of the same ticker with a later
    ``batch_ts`` and an earlier ``landed_ts``.  A response that lands no
    earlier than it was polled can only overtake another if it was polled
    inside the other's (batch_ts, landed_ts) interval, so the count is a band
    join: each response meets only responses polled on the days its own
    interval covers, never its whole ticker.  Responses stamped as landing
    before their poll fit no band; they are matched by ticker on the full
    condition, which keeps the count exact.  ``delay`` is landed_ts minus
    batch_ts in whole seconds, rounded down.
    """
    r = responses.select("response_id", "ticker", "batch_ts", "landed_ts")
    probe = r.select(
        "response_id",
        "ticker",
        "batch_ts",
        "landed_ts",
        F.explode(F.sequence(_day("batch_ts"), F.greatest(_day("batch_ts"), _day("landed_ts")))).alias("_day"),
    )
    normal = r.where(F.col("landed_ts") >= F.col("batch_ts"))
    odd = r.where(F.col("landed_ts") < F.col("batch_ts"))
    build = normal.select(
        "ticker", _day("batch_ts").alias("_day"), F.col("batch_ts").alias("o_batch"), F.col("landed_ts").alias("o_landed")
    )
    overtakes = (F.col("o_batch") > F.col("batch_ts")) & (F.col("o_landed") < F.col("landed_ts"))
    banded = probe.join(build, ["ticker", "_day"]).where(overtakes).select("response_id")
    odd_side = odd.select("ticker", F.col("batch_ts").alias("o_batch"), F.col("landed_ts").alias("o_landed"))
    unbanded = r.join(odd_side, "ticker").where(overtakes).select("response_id")
    counts = banded.unionByName(unbanded).groupBy("response_id").agg(F.count(F.lit(1)).alias("overtaken"))
    micros = F.expr("timestampdiff(MICROSECOND, batch_ts, landed_ts)")
    delay = F.floor(micros.cast("decimal(20,0)") / F.lit(1000000)).cast("bigint")
    return r.join(counts, "response_id").select(
        "response_id", "ticker", "batch_ts", "landed_ts", F.col("overtaken").cast("bigint"), delay.alias("delay")
    )


def redelivered_responses(responses: DataFrame) -> DataFrame:
    """Groups of two or more responses with equal ticker, stamp, status and body.

    Candidates are found by grouping on a content fingerprint (no bodies move);
    only candidate rows are then grouped on the exact body, so a fingerprint
    collision can never merge different bodies.
    """
    fp = responses.select("response_id", "ticker", "batch_ts", "status", body_fingerprint().alias("_fp"))
    dup_fp = fp.groupBy("ticker", "batch_ts", "status", "_fp").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1
    )
    candidate_ids = fp.join(
        dup_fp.select("ticker", "batch_ts", F.col("status").alias("_s"), "_fp"),
        ["ticker", "batch_ts", "_fp"],
    ).where(F.col("status").eqNullSafe(F.col("_s"))).select("response_id")
    candidates = responses.join(candidate_ids, "response_id", "left_semi")
    first = F.struct("landed_ts", "response_id")
    grouped = candidates.groupBy("ticker", "batch_ts", "status", "body").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(first).alias("_first"),
        F.max("landed_ts").alias("last_landed_ts"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "ticker",
        "batch_ts",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("_first.response_id").alias("first_response_id"),
        F.col("_first.landed_ts").alias("first_landed_ts"),
        "last_landed_ts",
    )


def unrequested_responses(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Responses whose ticker is not an active watchlist symbol, with a reason."""
    w = watchlist.select("ticker", F.col("active").alias("_active"))
    j = responses.select("response_id", "ticker", "batch_ts").join(w, "ticker", "left")
    return j.where(~F.coalesce(F.col("_active"), F.lit(False))).select(
        "response_id",
        "ticker",
        "batch_ts",
        F.when(F.col("_active").isNotNull(), F.lit("inactive")).otherwise(F.lit("unknown")).alias("reason"),
    )


def watchlist_poll_coverage(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Per requested symbol: polls reaching it, polls with usable data, last usable poll."""
    active = requested_symbols(watchlist)
    c = classify_responses(responses.join(active, "ticker", "left_semi"))
    per_poll = c.groupBy("ticker", "batch_ts").agg(F.bool_or(F.col("class") == "ok").alias("_usable"))
    per_ticker = per_poll.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if("_usable").alias("usable_polls"),
        F.max(F.when(F.col("_usable"), F.col("batch_ts"))).alias("last_usable"),
    )
    return active.join(per_ticker, "ticker", "left").select(
        "ticker",
        F.coalesce("polls", F.lit(0)).cast("bigint").alias("polls"),
        F.coalesce("usable_polls", F.lit(0)).cast("bigint").alias("usable_polls"),
        "last_usable",
    )


def approx_distinct_tickers_per_poll(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per poll: exact response count and approximate distinct usable tickers.

    HyperLogLog++ sketches merge map-side, so a poll of any size is counted
    without gathering its tickers.
    """
    c = classify_responses(responses)
    usable_ticker = F.when(F.col("class") == "ok", F.col("ticker"))
    return c.groupBy("batch_ts").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.approx_count_distinct(usable_ticker, rsd).cast("bigint").alias("tickers"),
    )


def _complete_bars(responses: DataFrame) -> DataFrame:
    """Bars of usable responses whose every field reads; other entries skipped."""
    typed = cast_fields(explode_series(classify_responses(responses)))
    complete = F.col("Date").isNotNull()
    for c in ("Open", "High", "Low", "Close", "Volume"):
        complete = complete & F.col(c).isNotNull()
    return typed.where(complete).select(
        "response_id",
        F.col("Ticker").alias("ticker"),
        "batch_ts",
        "landed_ts",
        F.col("Date").alias("date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Volume").alias("volume"),
    )


def reconcile_store_with_latest_snapshot(responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored bars whose close or volume disagrees with the ticker's newest usable response.

    The newest response per ticker is a grouped ``max`` over small columns;
    only those responses are parsed.
    """
    meta = usable(classify_responses(responses)).select("ticker", "batch_ts", "landed_ts", "response_id")
    newest = meta.groupBy("ticker").agg(F.max(F.struct("batch_ts", "landed_ts", "response_id")).alias("_n")).select(
        F.col("_n.response_id").alias("response_id")
    )
    snap = _complete_bars(responses.join(newest, "response_id", "left_semi"))
    stored = bars.select("date", "ticker", F.col("close").alias("stored_close"), F.col("volume").alias("stored_volume"))
    j = stored.join(snap, ["date", "ticker"])
    return j.where((F.col("stored_close") != F.col("close")) | (F.col("stored_volume") != F.col("volume"))).select(
        "date",
        "ticker",
        "response_id",
        "stored_close",
        F.col("close").alias("snapshot_close"),
        "stored_volume",
        F.col("volume").alias("snapshot_volume"),
    )


def previous_response(meta: DataFrame) -> DataFrame:
    """``response_id`` and the id of the ticker's previous response.

    Order is (batch_ts, landed_ts, response_id).  The link is found in two
    levels so that a symbol polled all day long never lands in one task:
    within each (ticker, poll day) by a window, and across days from one
    summary row per (ticker, day) carrying that day's last response.
    """
    order = ["batch_ts", "landed_ts", "response_id"]
    m = meta.select("response_id", "ticker", *order[:2]).withColumn("_day", F.col("batch_ts").cast("date"))
    in_day = Window.partitionBy("ticker", "_day").orderBy(*order)
    m = m.withColumn("_prev", F.lag("response_id").over(in_day))
    last = m.groupBy("ticker", "_day").agg(F.max_by("response_id", F.struct(*order)).alias("_last"))
    days = Window.partitionBy("ticker").orderBy("_day")
    carried = last.select("ticker", "_day", F.lag("_last").over(days).alias("_prev_day_last"))
    return m.join(carried, ["ticker", "_day"]).select(
        "response_id", F.coalesce("_prev", "_prev_day_last").alias("prev_response_id")
    )


def snapshot_corrections(responses: DataFrame) -> DataFrame:
    """Bars whose values change between consecutive usable snapshots of a ticker.

    Identical re-deliveries count once (the earliest landing is kept).  Each
    response is linked to its predecessor from response metadata only (see
    :func:`previous_response`); the entry comparison is then an equi-join on
    (previous response, date), which spreads evenly across tasks.
    """
    meta = usable(classify_responses(responses)).select(
        "response_id", "ticker", "batch_ts", "landed_ts", body_fingerprint().alias("_fp")
    )
    first_copy = Window.partitionBy("ticker", "batch_ts", "_fp").orderBy("landed_ts", "response_id")
    distinct_meta = meta.withColumn("_k", F.row_number().over(first_copy)).where(F.col("_k") == 1)
    links = previous_response(distinct_meta).where(F.col("prev_response_id").isNotNull())
    kept = responses.join(distinct_meta.select("response_id"), "response_id", "left_semi")
    bars = _complete_bars(kept).select("response_id", "ticker", "date", *VALUES)
    cur = bars.join(links, "response_id")
    prev = bars.select(
        F.col("response_id").alias("prev_response_id"), "date", *[F.col(c).alias("p_" + c) for c in VALUES]
    )
    j = cur.join(prev, ["prev_response_id", "date"])
    differs = F.lit(False)
    for c in VALUES:
        differs = differs | (F.col(c) != F.col("p_" + c))
    return j.where(differs).select(
        "ticker",
        "date",
        "prev_response_id",
        "response_id",
        F.col("p_close").alias("prev_close"),
        "close",
        F.col("p_volume").alias("prev_volume"),
        "volume",
    )
