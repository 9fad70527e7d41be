"""Ready-to-run jobs over a folder of the four market-feed tables.

Each job takes a session and a folder holding ``bars.parquet``,
``responses.parquet``, ``watchlist.parquet`` and ``replay_lines.parquet``,
and returns a DataFrame (nothing is collected).  Jobs that maintain tables
write them under a fresh folder inside the cluster's shared checkpoint
folder and return what they read back.

Parameters that a production run passes explicitly (``poll``, the stamp of the
poll to ingest, ``file_name`` of a replay file, ``date`` to rank) default to values derived from the data: the
earliest poll, the first replay file by name, the newest stored date.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import backtest, forecast, landings, merge, metrics, point_in_time, polls, quality, reports, risk
from barsmith.operators.metrics import with_ticker_date_position
from barsmith.plans import ingest
from barsmith.schema import BARS_SCHEMA, BATCH_COLUMNS, METRIC_COLUMNS
from barsmith.session import materialize, new_run_folder
from barsmith.sources import csv_replay, responses as resp
from barsmith.sources.snapshots import SnapshotTable

log = logging.getLogger("barsmith.jobs")


class Tables:
    """The feed's tables in one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def bars(self) -> DataFrame:
        return self.spark.read.schema(BARS_SCHEMA).parquet(f"{self.folder}/bars.parquet")

    def responses(self) -> DataFrame:
        return resp.read_responses(self.spark, f"{self.folder}/responses.parquet")

    def watchlist(self) -> DataFrame:
        return resp.read_watchlist(self.spark, f"{self.folder}/watchlist.parquet")

    def replay_lines(self) -> DataFrame:
        return csv_replay.read_replay_lines(self.spark, f"{self.folder}/replay_lines.parquet")


def first_poll(t: Tables) -> str:
    """Stamp of the earliest poll of a requested symbol, as ISO text."""
    ts = polls.polls_of_requested(t.responses(), t.watchlist()).agg(F.min("batch_ts")).first()[0]
    return ts.isoformat(sep=" ") if ts is not None else "1970-01-01 00:00:00"


def first_replay_file(t: Tables) -> str:
    name = t.replay_lines().agg(F.min("file_name")).first()[0]
    return name or ""


def _tables(spark: SparkSession, run: str) -> tuple[SnapshotTable, SnapshotTable]:
    return (
        SnapshotTable(spark, f"{run}/bars", BARS_SCHEMA),
        SnapshotTable(spark, f"{run}/metrics"),
    )


# --- metrics -------------------------------------------------------------------


def rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rolling_metrics(Tables(spark, folder).bars())


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_returns(Tables(spark, folder).bars()).select(
        "ticker", "date", "close", "prev_close", "daily_return"
    )


def order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.order_metrics(metrics.rolling_metrics(Tables(spark, folder).bars()))


def latest_metrics_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.latest_metrics_per_ticker(metrics.rolling_metrics(Tables(spark, folder).bars()))


def top_daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_daily_movers(Tables(spark, folder).bars(), k=10)


def volatility_ranking(spark: SparkSession, folder: str, date: str | None = None) -> DataFrame:
    return metrics.volatility_ranking(Tables(spark, folder).bars(), date)


def daily_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_market_summary(Tables(spark, folder).bars())


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_return_quantiles(Tables(spark, folder).bars())


def ewm_return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ewm_return_volatility(Tables(spark, folder).bars())


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return risk.return_correlations(Tables(spark, folder).bars())


def ticker_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    return risk.ticker_risk_report(Tables(spark, folder).bars())


def inverse_volatility_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.inverse_volatility_backtest(Tables(spark, folder).bars())


def volatility_forecast(spark: SparkSession, folder: str, until: str | None = None) -> DataFrame:
    """Train on bars up to ``until``, save the model, and forecast all later rows with the saved one."""
    bars = Tables(spark, folder).bars()
    last_day = F.lit(until).cast("date") if until else F.lit(forecast.default_last_day(bars))
    model = f"{new_run_folder(spark, 'volatility_forecast')}/model"
    forecast.train(bars.where(F.col("date") <= last_day), model)
    forecasts = materialize(forecast.forecast(bars, model).where(F.col("date") > last_day), "forecasts")
    errors = forecast.mean_errors(forecasts).first()
    log.info("mean absolute error: forecast %s, last volatility %s", errors["forecast"], errors["last_volatility"])
    return forecasts


def rebuild_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the metrics as a new snapshot of the metrics table; read it back."""
    table = SnapshotTable(spark, f"{new_run_folder(spark, 'rebuild_metrics_table')}/metrics")
    version = ingest.rebuild_metrics(Tables(spark, folder).bars(), table)
    return table.read(version).select(*METRIC_COLUMNS)


def incremental_metrics_refresh(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    """Merge a poll, then refresh only the metric rows it can affect."""
    t = Tables(spark, folder)
    bars_table, metrics_table = _tables(spark, new_run_folder(spark, "incremental_metrics_refresh"))
    ingest.rebuild_metrics(t.bars(), metrics_table)
    ingest.ingest_poll(
        t.responses(), t.watchlist(), poll or first_poll(t), bars_table, metrics_table, seed=t.bars(), incremental_metrics=True
    )
    return metrics_table.read().select(*METRIC_COLUMNS)


def poll_metric_impact(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    """Metric rows that merging a poll changes, with old and new values."""
    t = Tables(spark, folder)
    stored = t.bars()
    batch = _poll_batch(t, poll)
    touched = ingest.touched_keys(stored, batch)
    return ingest.metric_changes(stored, merge.upsert_bars(stored, batch), touched)


def metrics_snapshot_diff(spark: SparkSession, folder: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Metric rows that differ between two snapshots, by default the second newest and the newest."""
    kept = spark.read.parquet(f"{folder}/metrics_snapshots.parquet")
    newest = [r[0] for r in kept.select("snapshot_ts").where("snapshot_ts IS NOT NULL").distinct().orderBy(F.desc("snapshot_ts")).limit(2).collect()]
    newest += [None] * (2 - len(newest))

    def snapshot(stamp) -> DataFrame:
        return kept.where(F.col("snapshot_ts") == F.lit(stamp).cast("timestamp_ntz"))

    return metrics.metrics_diff(snapshot(old or newest[1]), snapshot(new or newest[0]))


def expire_table_snapshots(spark: SparkSession, folder: str, keep: int = 1) -> DataFrame:
    """Write the kept copies of the metrics table as successive snapshots, then delete all but the newest ``keep``."""
    copies = spark.read.parquet(f"{folder}/metrics_snapshots.parquet")
    stamps = [r[0] for r in copies.select("snapshot_ts").where("snapshot_ts IS NOT NULL").distinct().orderBy("snapshot_ts").collect()]
    table = SnapshotTable(spark, f"{new_run_folder(spark, 'expire_table_snapshots')}/metrics")
    written = {}
    for stamp in stamps:
        version = table.write(copies.where(F.col("snapshot_ts") == F.lit(stamp).cast("timestamp_ntz")).select(*METRIC_COLUMNS))
        written[version] = (stamp, table.read(version).count())
    table.expire(keep)
    left = {version: table.read(version).count() for version in table.versions()}
    rows = [(stamp, n, version in left, left.get(version, 0)) for version, (stamp, n) in written.items()]
    return spark.createDataFrame(rows, "snapshot_ts timestamp_ntz, rows bigint, kept boolean, rows_left bigint")


# --- stored bars and watchlist reports -------------------------------------------


def scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scan_bars(Tables(spark, folder).bars())


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.ticker_coverage(t.bars(), t.watchlist())


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bar_gaps(Tables(spark, folder).bars())


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_bars(Tables(spark, folder).bars())


def price_sanity_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_sanity_report(Tables(spark, folder).bars())


def stale_tickers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.stale_tickers(t.watchlist(), t.bars())


# --- responses ---------------------------------------------------------------------


def scan_responses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return resp.scan_responses(t.responses(), t.watchlist())


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    return resp.classify_with_counts(Tables(spark, folder).responses())


def filter_usable_responses(spark: SparkSession, folder: str) -> DataFrame:
    return resp.filter_usable_responses(Tables(spark, folder).responses())


def explode_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return resp.explode_daily_series(Tables(spark, folder).responses())


def cast_bar_fields(spark: SparkSession, folder: str) -> DataFrame:
    return resp.cast_bar_fields(Tables(spark, folder).responses())


def poll_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return resp.poll_status_summary(Tables(spark, folder).responses())


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return resp.response_quarantine(Tables(spark, folder).responses())


def repeated_dates_in_responses(spark: SparkSession, folder: str) -> DataFrame:
    return resp.repeated_dates_in_responses(Tables(spark, folder).responses())


def redelivered_responses(spark: SparkSession, folder: str) -> DataFrame:
    return landings.redelivered_responses(Tables(spark, folder).responses())


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    return landings.late_landings(Tables(spark, folder).responses())


def unrequested_responses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return landings.unrequested_responses(t.responses(), t.watchlist())


def watchlist_poll_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return landings.watchlist_poll_coverage(t.watchlist(), t.responses())


def approx_distinct_tickers_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    return landings.approx_distinct_tickers_per_poll(Tables(spark, folder).responses())


def reconcile_store_with_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return landings.reconcile_store_with_latest_snapshot(t.responses(), t.bars())


def snapshot_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return landings.snapshot_corrections(Tables(spark, folder).responses())


# --- poll batches and their validation --------------------------------------------


def _all_polls(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Every poll's collapsed batch (parsed once, then read from the shared
    checkpoint folder) and its verdict row."""
    r, w = t.responses(), t.watchlist()
    collapsed = materialize(polls.collapse_redeliveries(polls.typed_poll_entries(r, w)))
    return collapsed, polls.poll_verdicts(collapsed, polls.polls_of_requested(r, w))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    collapsed, _ = _all_polls(Tables(spark, folder))
    return polls.repeated_keys(collapsed)


def count_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    _, verdicts = _all_polls(Tables(spark, folder))
    return verdicts.select("batch_ts", F.col("bars").alias("rows"))


def poll_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    _, verdicts = _all_polls(Tables(spark, folder))
    return polls.validation_report(verdicts)


def union_ticker_batches(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return polls.union_ticker_batches(t.responses(), poll or first_poll(t))


def preview_batch(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    stamp = F.lit(poll or first_poll(t)).cast("timestamp_ntz")
    one = t.responses().where(F.col("batch_ts") == stamp)
    return polls.preview_batch(polls.typed_poll_entries(one, t.watchlist()))


# --- merge -----------------------------------------------------------------------


def _poll_batch(t: Tables, poll: str | None) -> DataFrame:
    collapsed, _ = polls.poll_batch(t.responses(), t.watchlist(), poll or first_poll(t))
    collapsed = materialize(collapsed)
    return polls.accepted_batch(collapsed, polls.poll_verdicts(collapsed))


def insert_new_bars(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return merge.insert_new_bars(t.bars(), _poll_batch(t, poll))


def detect_changed_bars(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return merge.detect_changed_bars(t.bars(), _poll_batch(t, poll))


def update_changed_bars(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return merge.update_changed_bars(t.bars(), _poll_batch(t, poll))


def poll_merge_preview(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    """What merging a poll (by default the earliest) would do to the stored bars; nothing is written to them.

    A poll that isn't accepted gives one row with its verdict only.
    """
    t = Tables(spark, folder)
    collapsed = materialize(polls.poll_batch(t.responses(), t.watchlist(), poll or first_poll(t))[0])
    verdict = polls.poll_verdicts(collapsed)
    outcome = F.coalesce(verdict.select("verdict").scalar(), F.lit("empty"))  # a poll without bars has no verdict row
    rows = merge.merge_preview(t.bars(), polls.accepted_batch(collapsed, verdict)).select(F.lit("accepted").alias("verdict"), "*")
    refused = spark.range(1).select(outcome.alias("verdict")).where("verdict != 'accepted'")
    return rows.unionByName(refused, allowMissingColumns=True)


def upsert_bars(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    """Merge a poll into the stored bars as a new snapshot."""
    t = Tables(spark, folder)
    table = SnapshotTable(spark, f"{new_run_folder(spark, 'upsert_bars')}/bars", BARS_SCHEMA)
    version = table.write(merge.upsert_bars(t.bars(), _poll_batch(t, poll)))
    return table.read(version)


def _fold_all(t: Tables):
    collapsed, verdicts = _all_polls(t)
    stored = t.bars()
    return polls.fold_polls(stored, polls.accepted_batches(collapsed, verdicts)), verdicts, stored


def bar_change_log(spark: SparkSession, folder: str) -> DataFrame:
    folded, _, _ = _fold_all(Tables(spark, folder))
    return polls.change_log(folded)


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each bar, as all polls in stamp order make them; read the table back."""
    folded, _, _ = _fold_all(Tables(spark, folder))
    table = SnapshotTable(spark, f"{new_run_folder(spark, 'bar_version_history')}/versions")
    return table.read(table.write(polls.bar_versions(folded)))


def metrics_as_first_known(spark: SparkSession, folder: str) -> DataFrame:
    folded, _, _ = _fold_all(Tables(spark, folder))
    return point_in_time.metrics_as_first_known(materialize(polls.bar_versions(folded), "versions"))


def merge_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    folded, verdicts, stored = _fold_all(Tables(spark, folder))
    return polls.step_counts(folded, verdicts, stored)


def catch_up_polls(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Apply every poll stamped from ``start`` to ``end``, by default all, in one run."""
    t = Tables(spark, folder)
    bounds = t.responses().agg(F.min("batch_ts"), F.max("batch_ts")).first()
    bars_table, metrics_table = _tables(spark, new_run_folder(spark, "catch_up_polls"))
    ingest.catch_up(t.responses(), t.watchlist(), start or F.lit(bounds[0]), end or F.lit(bounds[1]), bars_table, metrics_table, t.bars())
    return bars_table.read()


# --- end-to-end runs -------------------------------------------------------------


def ingest_api_batch(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    """Ingest a poll into a copy of the stored bars and rebuild metrics."""
    t = Tables(spark, folder)
    bars_table, metrics_table = _tables(spark, new_run_folder(spark, "ingest_api_batch"))
    ingest.ingest_poll(t.responses(), t.watchlist(), poll or first_poll(t), bars_table, metrics_table, seed=t.bars())
    return bars_table.read() if bars_table.exists() else t.bars()


def ingest_csv_replay(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Replay a CSV file into the stored bars and rebuild metrics."""
    t = Tables(spark, folder)
    bars_table, metrics_table = _tables(spark, new_run_folder(spark, "ingest_csv_replay"))
    ingest.ingest_csv_file(t.replay_lines(), file_name or first_replay_file(t), bars_table, metrics_table, seed=t.bars())
    return bars_table.read() if bars_table.exists() else t.bars()


def initial_load_from_poll(spark: SparkSession, folder: str, poll: str | None = None) -> DataFrame:
    """With no stored table, make a poll's accepted batch the table."""
    t = Tables(spark, folder)
    bars_table, _ = _tables(spark, new_run_folder(spark, "initial_load_from_poll"))
    ingest.initial_load(t.responses(), t.watchlist(), poll or first_poll(t), bars_table)
    if bars_table.exists():
        return bars_table.read()
    return spark.createDataFrame([], BARS_SCHEMA)


def create_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """First load of the whole stored history as a new keyed table."""
    t = Tables(spark, folder)
    bars_table, _ = _tables(spark, new_run_folder(spark, "create_keyed_table"))
    batch = t.bars().toDF(*BATCH_COLUMNS)
    try:
        ingest.create_keyed_table(batch, bars_table)
    except ValueError:
        return spark.createDataFrame([], BARS_SCHEMA)
    return bars_table.read()


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a table with the batch in its own column case plus a row index."""
    t = Tables(spark, folder)
    target = f"{new_run_folder(spark, 'replace_table')}/raw_data"
    batch = t.bars().toDF(*BATCH_COLUMNS)
    indexed = with_ticker_date_position(batch, "index", start=0, ticker="Ticker", date="Date")
    indexed.select("index", *BATCH_COLUMNS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- CSV replay ----------------------------------------------------------------------


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    return csv_replay.scan_csv(Tables(spark, folder).replay_lines())


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return csv_replay.parse_dates(Tables(spark, folder).replay_lines())


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required_columns(Tables(spark, folder).replay_lines())


def check_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing_values(Tables(spark, folder).replay_lines())


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(Tables(spark, folder).replay_lines())


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_column_types(Tables(spark, folder).replay_lines())


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_batch(Tables(spark, folder).replay_lines())


def csv_file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.csv_file_verdicts(Tables(spark, folder).replay_lines())


def csv_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.csv_line_quarantine(Tables(spark, folder).replay_lines())

