"""Polls: building each poll's batch, judging it, and applying polls in order.

A *poll* is the set of responses sharing one ``batch_ts``.  Its *batch* holds
the bars of its usable responses for requested (active watchlist) symbols,
each stamped with the poll's ``batch_ts``.  Identical re-deliveries (same
ticker, stamp, status and body) count once; a date repeated inside one body
keeps its later entry.

A poll is *accepted* when its batch is non-empty and has no NULL or NaN, no
negative price or volume and no repeated (date, ticker).  Acceptance depends
on the poll alone, so it is computed for every poll at once with grouped
aggregates instead of poll by poll.

Applying accepted polls to the stored bars in stamp order is a fold per key:
each (date, ticker) sees its stored row (if any) followed by its batch rows in
stamp order, and each step inserts, updates or leaves the row.  That makes the
whole catch-up one window over keys -- one shuffle, however many polls --
rather than one merge job per poll.  Keys spread work evenly: a symbol polled
many times a day still splits by date across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.merge import to_store
from barsmith.schema import BAR_COLUMNS, BATCH_COLUMNS, KEY, NUMERIC_BATCH_COLUMNS, VALUES
from barsmith.session import materialize
from barsmith.sources.responses import cast_fields, classify_responses, explode_series, scan_responses

MISSING_VALUES_MESSAGE = "Data contains missing values."


def negative_message(column: str) -> str:
    return f"Column '{column}' contains negative values."


def typed_poll_entries(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Typed bar entries of usable responses for requested symbols.

    Columns: batch_ts, Ticker, date_key, Date, Open..Volume, ``_source`` (the
    content fingerprint used to collapse identical re-deliveries), ``_keys``
    (how many entries its response has) and response_id.
    """
    entries = explode_series(classify_responses(scan_responses(responses, watchlist)))
    return cast_fields(entries)


def _has_missing(c: str) -> Column:
    col = F.col(c)
    if c in ("Open", "High", "Low", "Close"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _any_missing() -> Column:
    return reduce(lambda a, b: a | b, [_has_missing(c) for c in ["Date", "Ticker", *NUMERIC_BATCH_COLUMNS]])


def collapse_redeliveries(entries: DataFrame) -> DataFrame:
    """One row per (poll, ticker, date key) with the number of distinct sources.

    ``sources`` > 1 means different responses of one poll give the same key,
    which is a repeated key; identical re-deliveries share a source and so
    count once.  The entries are shuffled once by (poll, ticker, date key);
    both aggregations below reuse that partitioning and keep only fixed-width
    buffers, so Spark runs them as plain hash aggregates.
    """
    keys = ["batch_ts", "Ticker", "date_key"]
    flagged = entries.withColumn("_missing", _any_missing()).repartition(*keys)
    flags = ["_missing", *[f"_neg_{c}" for c in NUMERIC_BATCH_COLUMNS]]
    per_source = flagged.groupBy(*keys, "_source").agg(
        F.any_value("Date").alias("Date"),
        *[F.any_value(c).alias(c) for c in NUMERIC_BATCH_COLUMNS],
        F.bool_or("_missing").alias("_missing"),
        *[F.bool_or(F.col(c) < 0).alias(f"_neg_{c}") for c in NUMERIC_BATCH_COLUMNS],
    )
    return per_source.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("sources"),
        F.any_value("Date").alias("Date"),
        *[F.any_value(c).alias(c) for c in NUMERIC_BATCH_COLUMNS],
        *[F.bool_or(f).alias(f) for f in flags],
    )


def poll_verdicts(collapsed: DataFrame, polls: DataFrame | None = None) -> DataFrame:
    """Per poll: batch size, rule results, error messages and ``accepted``.

    ``polls`` (a ``batch_ts`` column) lists polls to report even when no
    response of theirs was usable; they get ``bars = 0`` and no verdict.
    Errors come in rule order: missing values, then negatives by column
    (Open, High, Low, Close, Volume), then repeated keys.
    """
    repeated = (F.col("sources") > 1) & F.col("Date").isNotNull()
    per_poll = collapsed.groupBy("batch_ts").agg(
        F.sum("sources").cast("bigint").alias("bars"),
        F.coalesce(F.bool_or("_missing"), F.lit(False)).alias("has_missing"),
        *[F.coalesce(F.bool_or(f"_neg_{c}"), F.lit(False)).alias(f"neg_{c}") for c in NUMERIC_BATCH_COLUMNS],
        F.count_if(repeated).cast("bigint").alias("repeated_keys"),
    )
    return _judged(per_poll, polls)


def judge_entries(entries: DataFrame, polls: DataFrame) -> DataFrame:
    """The verdicts of :func:`poll_verdicts`, straight from entries with re-deliveries.

    Each response is summed up where it is read, so the entries are not
    shuffled.  Only those of symbols with several different responses in one
    poll are grouped by date, to find repeated keys.
    """
    keys = ["batch_ts", "Ticker"]
    flags = ["_missing", *[f"_neg_{c}" for c in NUMERIC_BATCH_COLUMNS]]
    per_source = entries.groupBy(*keys, "_source").agg(
        F.max("_keys").alias("keys"),
        F.bool_or(_any_missing()).alias("_missing"),
        *[F.bool_or(F.col(c) < 0).alias(f"_neg_{c}") for c in NUMERIC_BATCH_COLUMNS],
    )
    # Both are written, so that Spark knows how small they are and broadcasts them.
    per_ticker = materialize(
        per_source.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("sources"), F.sum("keys").alias("bars"), *[F.bool_or(f).alias(f) for f in flags]
        ),
        "judged",
    )
    several = materialize(per_ticker.where("sources > 1").select(*keys), "several")
    dates = entries.where(F.col("Date").isNotNull()).select(*keys, "date_key", "_source").join(several, keys, "left_semi")
    repeated = dates.distinct().groupBy(*keys, "date_key").count().where("count > 1")
    per_poll = per_ticker.groupBy("batch_ts").agg(
        F.sum("bars").cast("bigint").alias("bars"),
        F.coalesce(F.bool_or("_missing"), F.lit(False)).alias("has_missing"),
        *[F.coalesce(F.bool_or(f"_neg_{c}"), F.lit(False)).alias(f"neg_{c}") for c in NUMERIC_BATCH_COLUMNS],
    )
    return _judged(per_poll.join(repeated.groupBy("batch_ts").agg(F.count(F.lit(1)).alias("repeated_keys")), "batch_ts", "left"), polls)


def _judged(per_poll: DataFrame, polls: DataFrame | None) -> DataFrame:
    """Errors and verdicts from the rule results of each poll."""
    if polls is not None:
        per_poll = polls.select("batch_ts").distinct().join(per_poll, "batch_ts", "left").fillna(
            {"bars": 0, "repeated_keys": 0, "has_missing": False, **{f"neg_{c}": False for c in NUMERIC_BATCH_COLUMNS}}
        )
    messages = F.array(
        F.when(F.col("has_missing"), F.lit(MISSING_VALUES_MESSAGE)),
        *[F.when(F.col(f"neg_{c}"), F.lit(negative_message(c))) for c in NUMERIC_BATCH_COLUMNS],
        F.when(
            F.col("repeated_keys") > 0,
            F.concat(F.lit("Repeated key (date, ticker): "), F.col("repeated_keys").cast("string")),
        ),
    )
    errors = F.filter(messages, lambda m: m.isNotNull())
    return (
        per_poll.withColumn("errors", errors)
        .withColumn("accepted", (F.col("bars") > 0) & (F.size("errors") == 0))
        .withColumn(
            "verdict",
            F.when(F.col("bars") == 0, F.lit("empty"))
            .when(F.col("accepted"), F.lit("accepted"))
            .otherwise(F.lit("rejected")),
        )
    )


def polls_of_requested(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct ``batch_ts`` of responses for requested symbols."""
    return scan_responses(responses, watchlist).select("batch_ts").distinct()


def batch_rows(collapsed: DataFrame) -> DataFrame:
    """The batch in batch column names, stamped with its poll."""
    return collapsed.select(
        "batch_ts",
        "Date",
        "Ticker",
        *NUMERIC_BATCH_COLUMNS,
        F.col("batch_ts").alias("curr_timestamp"),
    )


def accepted_batches(collapsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Batch rows of accepted polls only, with stored column names.

    Entries with re-deliveries will do for ``collapsed`` where equal rows do no harm.
    ``verdicts`` holds one row per poll, so the semi join is planned as a
    broadcast when it is small and as a shuffle join otherwise.
    """
    ok = verdicts.where(F.col("accepted")).select("batch_ts")
    rows = batch_rows(collapsed).join(ok, "batch_ts", "left_semi")
    return rows.select("batch_ts", *[F.col(b).alias(s) for b, s in zip(BATCH_COLUMNS, BAR_COLUMNS)])


# --- applying polls in stamp order ------------------------------------------------

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def changing_steps(accepted: DataFrame, apart: DataFrame) -> DataFrame:
    """The rows of ``accepted`` without those that repeat what their key already has.

    Successive polls mostly send the same bars again.  Equal bars of a key are
    summed up where they are read, and only the first of them is kept.  Keys
    that go back to an earlier value, and those in ``apart``, which other
    batches change too, keep all their rows.  Folding gives the same inserts
    and updates either way.
    """
    w = Window.partitionBy(*KEY)
    before = w.orderBy("batch_ts").rowsBetween(Window.unboundedPreceding, -1)
    runs = accepted.groupBy(*KEY, *VALUES).agg(F.min("batch_ts").alias("batch_ts"), F.max("batch_ts").alias("_until"))
    runs = runs.withColumn("_back", F.coalesce(F.max("_until").over(before) >= F.col("batch_ts"), F.lit(False)))
    runs = materialize(runs.withColumn("_back", F.bool_or("_back").over(w)), "runs")
    whole = materialize(runs.where("_back").select(*KEY).unionByName(apart.select(*KEY)).distinct(), "whole")
    first = runs.join(whole, KEY, "left_anti").withColumn("curr_timestamp", F.col("batch_ts"))
    return first.select(*accepted.columns).unionByName(accepted.join(whole, KEY, "left_semi").select(*accepted.columns))


def fold_polls(stored: DataFrame, accepted: DataFrame, order: tuple[str, ...] = ("batch_ts",)) -> DataFrame:
    """Every key's history of steps when accepted polls apply in stamp order.

    ``accepted`` has ``batch_ts`` plus the stored columns.  The result has one
    row per stored row and per batch row: ``_stored`` marks the stored row,
    ``action`` is insert, update or unchanged for batch rows, ``old_*`` hold the
    values just before the step, ``stamp`` the key's stamp just after it and
    ``is_last`` marks the key's final state.  Batches apply in ascending ``order``,
    columns of ``accepted`` that may go beyond the stamp; NULL comes first.
    """
    absent = [F.lit(None).cast(accepted.schema[c].dataType).alias(c) for c in order]
    base = stored.select(*BAR_COLUMNS, *absent, F.lit(True).alias("_stored"))
    steps = accepted.select(*BAR_COLUMNS, *order, F.lit(False).alias("_stored"))
    both = base.unionByName(steps)
    w = Window.partitionBy(*KEY).orderBy(F.col("_stored").desc(), *[F.col(c).asc() for c in order])
    prev = {c: F.lag(c).over(w) for c in VALUES}
    has_prev = F.lag("_stored").over(w).isNotNull()
    differs = F.coalesce(reduce(lambda a, b: a | b, [F.col(c) != prev[c] for c in VALUES]), F.lit(False))
    action = (
        F.when(F.col("_stored"), F.lit(None).cast("string"))
        .when(~has_prev, F.lit(INSERT))
        .when(differs, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    stepped = both.select(
        "*",
        *[prev[c].alias("old_" + c) for c in VALUES],
        action.alias("action"),
        F.lead("_stored").over(w).isNull().alias("is_last"),
    )
    # The stamp moves only when a step inserts or updates the row.
    moved = F.when(F.col("_stored") | F.col("action").isin(INSERT, UPDATE), F.col("curr_timestamp"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stepped.withColumn("stamp", F.last(moved, ignorenulls=True).over(upto))


def final_bars(folded: DataFrame) -> DataFrame:
    """The stored table after every step: each key's last state and stamp."""
    return folded.where(F.col("is_last")).select(
        *KEY, *VALUES, F.col("stamp").alias("curr_timestamp")
    ).select(*BAR_COLUMNS)


def bars_as_of(folded: DataFrame, at: Column, order: tuple[str, ...] = ("batch_ts",)) -> DataFrame:
    """The stored table after every step up to and including ``at``; ``order`` is that of the fold."""
    w = Window.partitionBy(*KEY).orderBy(F.col("_stored").desc(), *[F.col(c).asc() for c in order])
    following = folded.withColumn("_next", F.lead("batch_ts").over(w))
    current = (F.col("_stored") | (F.col("batch_ts") <= at)) & (F.col("_next").isNull() | (F.col("_next") > at))
    return following.where(current).select(*KEY, *VALUES, F.col("stamp").alias("curr_timestamp")).select(*BAR_COLUMNS)


def change_log(folded: DataFrame) -> DataFrame:
    """Every insert and update, with the close and volume before and after."""
    return folded.where(F.col("action").isin(INSERT, UPDATE)).select(
        "batch_ts",
        "date",
        "ticker",
        "action",
        F.col("old_close"),
        F.col("old_volume"),
        F.col("close").alias("new_close"),
        F.col("volume").alias("new_volume"),
    )


def bar_versions(folded: DataFrame) -> DataFrame:
    """Every version of each bar, with the polls that wrote and replaced it.

    ``valid_from`` is NULL for rows stored at the start, and ``valid_to`` for
    current versions.  The windows reuse the partitioning and order of the fold.
    """
    w = Window.partitionBy(*KEY).orderBy(F.col("_stored").desc(), F.col("batch_ts").asc())
    written = folded.where(F.col("_stored") | F.col("action").isin(INSERT, UPDATE))
    return written.select(
        *KEY,
        F.row_number().over(w).alias("version"),
        *VALUES,
        F.col("batch_ts").alias("valid_from"),
        F.lead("batch_ts").over(w).alias("valid_to"),
    )


def step_counts(folded: DataFrame, verdicts: DataFrame, stored: DataFrame) -> DataFrame:
    """Per accepted poll: inserted, updated, unchanged and retained bars.

    Retained is the table size just before the poll minus the stored keys it
    matched; the size is the stored count plus the inserts of earlier polls.
    Those are summed up within each day and then over one row per day, so no
    task holds all polls.
    """
    steps = folded.where(~F.col("_stored")).groupBy("batch_ts").agg(
        F.count_if(F.col("action") == INSERT).alias("inserted"),
        F.count_if(F.col("action") == UPDATE).alias("updated"),
        F.count_if(F.col("action") == UNCHANGED).alias("unchanged"),
    )
    accepted = verdicts.where(F.col("accepted")).select("batch_ts")
    per_poll = accepted.join(steps, "batch_ts", "left").fillna(0, ["inserted", "updated", "unchanged"])
    day = F.coalesce(F.to_date("batch_ts"), F.lit("0001-01-01").cast("date"))
    per_poll = materialize(per_poll.withColumn("_day", day), "poll_steps")  # one small row per poll
    before = (Window.unboundedPreceding, -1)
    earlier_days = F.sum(F.sum("inserted")).over(Window.orderBy("_day").rowsBetween(*before))
    days = per_poll.groupBy("_day").agg(F.coalesce(earlier_days, F.lit(0)).alias("_earlier_days"))
    same_day = F.sum("inserted").over(Window.partitionBy("_day").orderBy("batch_ts").rowsBetween(*before))
    stored_rows = stored.select(F.count(F.lit(1))).scalar()
    size_before = stored_rows + F.col("_earlier_days") + F.coalesce(same_day, F.lit(0))
    return per_poll.join(days, "_day").select(
        "batch_ts",
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("updated").cast("bigint").alias("updated"),
        F.col("unchanged").cast("bigint").alias("unchanged"),
        (size_before - F.col("updated") - F.col("unchanged")).cast("bigint").alias("retained"),
    )


def poll_batch(responses: DataFrame, watchlist: DataFrame, batch_ts: Column | str) -> tuple[DataFrame, DataFrame]:
    """The batch of one poll in batch column names, and its verdict row.

    The stamp filter sits directly on the responses scan, so Parquet skips row
    groups of other polls.
    """
    p = F.lit(batch_ts).cast("timestamp_ntz") if isinstance(batch_ts, str) else batch_ts
    one = responses.where(F.col("batch_ts") == p)
    collapsed = collapse_redeliveries(typed_poll_entries(one, watchlist))
    verdict = poll_verdicts(collapsed, polls_of_requested(one, watchlist))
    return collapsed, verdict


def accepted_batch(collapsed: DataFrame, verdict: DataFrame) -> DataFrame:
    """The poll's batch in batch column names if accepted, else no rows."""
    ok = verdict.where(F.col("accepted")).select("batch_ts")
    return batch_rows(collapsed).join(ok, "batch_ts", "left_semi").select(*BATCH_COLUMNS)


def union_ticker_batches(responses: DataFrame, batch_ts: Column | str) -> DataFrame:
    """All bars of every usable response of one poll, duplicates kept."""
    p = F.lit(batch_ts).cast("timestamp_ntz") if isinstance(batch_ts, str) else batch_ts
    one = responses.where(F.col("batch_ts") == p)
    typed = cast_fields(explode_series(classify_responses(one)))
    return typed.select(
        "Date", "Ticker", *NUMERIC_BATCH_COLUMNS, F.col("batch_ts").alias("curr_timestamp")
    )


def preview_batch(entries: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a poll's typed entries by Ticker ascending (bytes) then Date descending.

    Identical re-deliveries count once; different responses for a ticker show
    all their rows.
    """
    rows = entries.dropDuplicates(["Ticker", "date_key", "_source"]).withColumn("curr_timestamp", F.col("batch_ts"))
    return rows.select(*BATCH_COLUMNS).orderBy(F.col("Ticker").asc(), F.col("Date").desc_nulls_last()).limit(n)


def validation_report(verdicts: DataFrame) -> DataFrame:
    """One row per error of each poll: batch_ts, seq (1-based) and message."""
    return verdicts.select("batch_ts", F.posexplode("errors").alias("_pos", "message")).select(
        "batch_ts", (F.col("_pos") + 1).cast("int").alias("seq"), "message"
    )


def repeated_keys(collapsed: DataFrame) -> DataFrame:
    """Keys that occur more than once in a poll's batch (NULL dates ignored)."""
    return collapsed.where((F.col("sources") > 1) & F.col("Date").isNotNull()).select(
        "batch_ts", F.col("Date").alias("date"), F.col("Ticker").alias("ticker"), F.col("sources").alias("occurrences")
    )
