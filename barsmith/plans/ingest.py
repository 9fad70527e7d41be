"""End-to-end ingest runs: validate a whole batch, merge it, rebuild metrics.

Each run loads one batch (a poll of landed responses or one CSV replay
file), validates it as a whole, and only if it is accepted upserts it into
the stored bars and rebuilds the metrics table.  An empty or rejected batch
changes nothing; its errors are logged and returned.

Errors propagate to the caller, repeated keys are checked before every write,
and every table write is a new snapshot, so a failed merge or rebuild leaves
the previous table readable.

Only small results reach the driver: the verdict row of the batch and the
merge counts.  Bars stay on the executors from scan to write.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.merge import detect_changed_bars, insert_new_bars, merge_counts, to_store, upsert_bars
from barsmith.operators.metrics import LONG_WINDOW, rolling_metrics
from barsmith.operators.polls import (
    accepted_batch,
    accepted_batches,
    collapse_redeliveries,
    final_bars,
    fold_polls,
    poll_batch,
    poll_verdicts,
    polls_of_requested,
    typed_poll_entries,
)
from barsmith.operators.quality import accepted_csv_batch
from barsmith.schema import BAR_COLUMNS, BARS_SCHEMA, KEY, METRIC_COLUMNS
from barsmith.session import materialize
from barsmith.sources.snapshots import SnapshotTable

log = logging.getLogger("barsmith.ingest")

REPEATED_KEY_MESSAGE = "Repeated key (date, ticker)"


@dataclass
class RunReport:
    """What one ingest run did."""

    source: str
    verdict: str
    rows: int
    errors: list[str] = field(default_factory=list)
    inserted: int | None = None
    updated: int | None = None
    bars_version: int | None = None
    metrics_version: int | None = None


def rebuild_metrics(bars: DataFrame, metrics_table: SnapshotTable) -> int:
    """Replace the metrics table with a full recomputation over ``bars``."""
    return metrics_table.write(rolling_metrics(bars))


def create_keyed_table(batch: DataFrame, bars_table: SnapshotTable) -> int:
    """First load: the batch becomes the bar table, unique on (date, ticker).

    Refuses repeated keys and refuses to replace an existing table.
    """
    stored = to_store(batch)
    repeated = stored.groupBy(*KEY).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError("batch repeats a (date, ticker) key; no table created")
    version = bars_table.write(stored, create_only=True)
    bars_table.declare_key(KEY)
    return version


def apply_batch(
    stored: DataFrame | None, batch: DataFrame, bars_table: SnapshotTable, count: bool = False
) -> tuple[int | None, int | None, int | None]:
    """Upsert a validated batch; return (new version, inserted, updated).

    With no stored table the batch becomes the table.  The counts take extra
    joins, so they are computed only with ``count``; a counted batch that
    would neither insert nor change a row writes nothing.
    """
    if stored is None:
        version = create_keyed_table(batch, bars_table)
        return version, None, 0
    inserted = updated = None
    if count:
        counts = merge_counts(stored, batch).first()
        inserted, updated = counts["inserted"], counts["updated"]
        if inserted == 0 and updated == 0:
            return None, 0, 0
    version = bars_table.write(upsert_bars(stored, batch))
    return version, inserted, updated


def _current(bars_table: SnapshotTable, seed: DataFrame | None) -> DataFrame | None:
    return bars_table.read() if bars_table.exists() else seed


def ingest_poll(
    responses: DataFrame,
    watchlist: DataFrame,
    batch_ts: Column | str,
    bars_table: SnapshotTable,
    metrics_table: SnapshotTable,
    seed: DataFrame | None = None,
    incremental_metrics: bool = False,
) -> RunReport:
    """Ingest one poll: parse, validate as a whole, upsert, rebuild metrics.

    ``seed`` is the stored history to start from when ``bars_table`` has no
    snapshot yet (``None`` makes the first accepted poll the table).  With
    ``incremental_metrics`` and an existing metrics table, only the metric
    rows the merge can affect are recomputed (see :func:`refresh_metrics`).
    """
    collapsed, verdict = poll_batch(responses, watchlist, batch_ts)
    collapsed = collapsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        v = verdict.first()
        source = str(batch_ts)
        if v is None or v["bars"] == 0:
            log.info("poll %s: empty batch, nothing written", source)
            return RunReport(source, "empty", 0)
        if not v["accepted"]:
            for e in v["errors"]:
                log.warning("poll %s rejected: %s", source, e)
            return RunReport(source, "rejected", v["bars"], list(v["errors"]))
        batch = accepted_batch(collapsed, verdict)
        before = _current(bars_table, seed)
        version, inserted, updated = apply_batch(before, batch, bars_table)
        report = RunReport(source, "accepted", v["bars"], [], inserted, updated, version)
        current = _current(bars_table, seed)
        if incremental_metrics and before is not None and metrics_table.exists():
            touched = touched_keys(before, batch).unionByName(stale_keys(current, metrics_table.read())).distinct()
            refreshed = refresh_metrics(current, touched, metrics_table.read())
            report.metrics_version = metrics_table.write(refreshed)
        else:
            report.metrics_version = rebuild_metrics(current, metrics_table)
        return report
    finally:
        collapsed.unpersist()


def ingest_csv_file(
    lines: DataFrame,
    file_name: str,
    bars_table: SnapshotTable,
    metrics_table: SnapshotTable,
    seed: DataFrame | None = None,
) -> RunReport:
    """Replay one landed CSV file: parse by header names, validate, upsert, rebuild.

    Rows keep their own ``curr_timestamp``.  A file with no lines at all
    ends the run with an error.
    """
    rows, verdict = accepted_csv_batch(lines, file_name)
    v = verdict.first()
    if v is None:
        raise FileNotFoundError(f"replay file {file_name} not found")
    if v["verdict"] == "empty":
        log.info("file %s: header only, nothing written", file_name)
        return RunReport(file_name, "empty", 0)
    if v["verdict"] == "rejected":
        errors = list(v["messages"])
        if v["errors"] > len(errors):
            errors.append(REPEATED_KEY_MESSAGE)
        for e in errors:
            log.warning("file %s rejected: %s", file_name, e)
        return RunReport(file_name, "rejected", v["data_rows"], errors)
    version, inserted, updated = apply_batch(_current(bars_table, seed), rows, bars_table)
    report = RunReport(file_name, "accepted", v["data_rows"], [], inserted, updated, version)
    report.metrics_version = rebuild_metrics(_current(bars_table, seed), metrics_table)
    return report


def catch_up(
    responses: DataFrame,
    watchlist: DataFrame,
    start: Column | str,
    end: Column | str,
    bars_table: SnapshotTable,
    metrics_table: SnapshotTable,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Apply every poll stamped in [start, end] in stamp order; one write at the end.

    Polls are judged one by one (a bad poll cannot reject a good one) but
    applied together as a per-key fold, so the catch-up costs one shuffle
    whatever the number of polls.  Returns the per-poll verdicts.
    """
    lo = F.lit(start).cast("timestamp_ntz") if isinstance(start, str) else start
    hi = F.lit(end).cast("timestamp_ntz") if isinstance(end, str) else end
    window = responses.where((F.col("batch_ts") >= lo) & (F.col("batch_ts") <= hi))
    collapsed = collapse_redeliveries(typed_poll_entries(window, watchlist)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Written once: listing the polls reads all responses again.
        verdicts = materialize(poll_verdicts(collapsed, polls_of_requested(window, watchlist)), "verdicts")
        stored = _current(bars_table, seed)
        if stored is None:
            stored = window.sparkSession.createDataFrame([], BARS_SCHEMA)
        merged = final_bars(fold_polls(stored, accepted_batches(collapsed, verdicts)))
        bars_table.write(merged)
        rebuild_metrics(bars_table.read(), metrics_table)
        return verdicts.select("batch_ts", "bars", "verdict", "errors")
    finally:
        collapsed.unpersist()


def initial_load(
    responses: DataFrame, watchlist: DataFrame, batch_ts: Column | str, bars_table: SnapshotTable
) -> RunReport:
    """First load: the poll's accepted batch becomes the keyed bar table.

    Nothing is created when the poll is empty or rejected.
    """
    if bars_table.exists():
        raise FileExistsError(f"table {bars_table.path} already exists")
    collapsed, verdict = poll_batch(responses, watchlist, batch_ts)
    collapsed = collapsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        v = verdict.first()
        source = str(batch_ts)
        if v is None or v["bars"] == 0:
            return RunReport(source, "empty", 0)
        if not v["accepted"]:
            return RunReport(source, "rejected", v["bars"], list(v["errors"]))
        version = create_keyed_table(accepted_batch(collapsed, verdict), bars_table)
        return RunReport(source, "accepted", v["bars"], [], v["bars"], 0, version)
    finally:
        collapsed.unpersist()


def recompute_bounds(bars: DataFrame, touched: DataFrame, context: int = LONG_WINDOW) -> DataFrame:
    """Per touched ticker: ``_d0``, its earliest touched date, and ``_from``,
    the date of the ``context``-th stored row before it (or ``_d0``).

    A metric row depends on its own bar and the ``context`` bars before it,
    so rows before ``_d0`` cannot change and rows from ``_from`` on suffice
    to recompute the rest.  The predecessors come from a per-ticker
    top-``context`` window, which Spark limits before the shuffle.
    """
    start = touched.groupBy("ticker").agg(F.min("date").alias("_d0"))
    earlier = bars.select("ticker", "date").join(start, "ticker").where(F.col("date") < F.col("_d0"))
    nearest = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    ctx = (
        earlier.withColumn("_rn", F.row_number().over(nearest))
        .where(F.col("_rn") <= context)
        .groupBy("ticker")
        .agg(F.min("date").alias("_from"))
    )
    return start.join(ctx, "ticker", "left").select("ticker", "_d0", F.coalesce("_from", "_d0").alias("_from"))


def _metrics_from(bars: DataFrame, bounds: DataFrame) -> DataFrame:
    """Metrics of rows at or after ``_d0``, computed over rows from ``_from``."""
    rows = bars.join(bounds, "ticker").where(F.col("date") >= F.col("_from")).select(*BAR_COLUMNS)
    fresh = rolling_metrics(rows).join(bounds.select("ticker", "_d0"), "ticker")
    return fresh.where(F.col("date") >= F.col("_d0")).select(*METRIC_COLUMNS)


def refresh_metrics(
    bars_after: DataFrame, touched: DataFrame, old_metrics: DataFrame, context: int = LONG_WINDOW
) -> DataFrame:
    """Metrics after a merge, recomputing only rows the merge can affect.

    ``touched`` lists the (date, ticker) keys the merge inserted or changed.
    Each touched ticker is recomputed from its earliest touched date (see
    :func:`recompute_bounds`); rows before it and untouched tickers are
    copied from ``old_metrics``.
    """
    # One row per ticker, written so that Spark knows its size and broadcasts it rather than shuffle both tables.
    bounds = materialize(recompute_bounds(bars_after, touched, context), "bounds")
    start = bounds.select("ticker", "_d0")
    fresh = _metrics_from(bars_after, bounds)
    untouched = old_metrics.join(start, "ticker", "left_anti")
    before = old_metrics.join(start, "ticker").where(F.col("date") < F.col("_d0")).drop("_d0")
    return untouched.unionByName(before).unionByName(fresh).select(*METRIC_COLUMNS)


# Metric columns compared when reporting what a merge changed.
COMPARED_METRICS = METRIC_COLUMNS[3:]


def metric_changes(bars_before: DataFrame, bars_after: DataFrame, touched: DataFrame) -> DataFrame:
    """Metric rows whose values a merge changes, before and after.

    Only rows the merge can reach are computed on either side (see
    :func:`recompute_bounds`).  ``change`` is ``inserted`` for a new bar and
    ``recomputed`` for a stored bar whose metrics moved, including bars up to
    ten rows after a corrected one.
    """
    bounds_after = recompute_bounds(bars_after, touched)
    bounds_before = recompute_bounds(bars_before, touched)
    new = _metrics_from(bars_after, bounds_after)
    old = _metrics_from(bars_before, bounds_before).select(
        "ticker", "date", *[F.col(c).alias("old_" + c) for c in COMPARED_METRICS], F.lit(True).alias("_existed")
    )
    j = new.join(old, ["ticker", "date"], "left")
    moved = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col("old_" + c)) for c in COMPARED_METRICS])
    return j.where(F.col("_existed").isNull() | moved).select(
        "ticker",
        "date",
        F.when(F.col("_existed").isNull(), F.lit("inserted")).otherwise(F.lit("recomputed")).alias("change"),
        F.col("old_daily_return"),
        F.col("daily_return").alias("new_daily_return"),
        F.col("old_return_volatility_10d"),
        F.col("return_volatility_10d").alias("new_return_volatility_10d"),
    )


def touched_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys an upsert of ``batch`` inserts or changes."""
    return insert_new_bars(stored, batch).select(*KEY).unionByName(detect_changed_bars(stored, batch).select(*KEY))


def stale_keys(bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Keys of bars that the metrics don't reflect: missing, or with another stamp.

    A run that stopped between writing bars and metrics leaves such bars; the
    next refresh picks them up here.
    """
    return bars.join(metrics.select(*KEY, "curr_timestamp"), [*KEY, "curr_timestamp"], "left_anti").select(*KEY)
