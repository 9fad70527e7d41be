"""Upsert of a validated batch into the stored bars, keyed on (date, ticker).

A stored row *changes* when any of open, high, low, close or volume differs
exactly from the batch row; stamps are never compared, so the last batch
applied wins.  An unchanged row keeps its old ``curr_timestamp``.  Change
detection uses plain ``!=`` on purpose: NULL against a value is not a change.

The batch is expected to be unique on the key (see
:func:`barsmith.operators.quality.repeated_keys`).  Every join puts the stored
history on the streaming side and the batch on the build side, so when the
batch is small Spark's size-checked broadcast (or AQE at runtime) joins it
without shuffling the history; a large batch falls back to a shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.schema import BAR_COLUMNS, KEY, VALUES


def lowercase_columns(batch: DataFrame) -> DataFrame:
    """Rename a batch's columns to lower case for storage; values untouched."""
    return batch.toDF(*[c.lower() for c in batch.columns])


def to_store(batch: DataFrame) -> DataFrame:
    """The eight stored columns of a batch, in storage order."""
    return lowercase_columns(batch).select(*BAR_COLUMNS)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*KEY, *[F.col(c).alias(prefix + c) for c in VALUES + ["curr_timestamp"]])


def changed(old: str = "old_", new: str = "new_") -> Column:
    """True when any value differs; NULL on either side is not a difference."""
    tests = [F.col(old + c) != F.col(new + c) for c in VALUES]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def changed_columns(old: str = "old_", new: str = "new_") -> Column:
    """Names of the differing values, in open/high/low/close/volume order."""
    flags = F.array(*[F.when(F.col(old + c) != F.col(new + c), F.lit(c)) for c in VALUES])
    return F.filter(flags, lambda x: x.isNotNull())


def _matched(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return _prefixed(stored, "old_").join(_prefixed(to_store(batch), "new_"), KEY, "inner")


def insert_new_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored, with the batch's values and stamp.

    Only the stored key columns are read for this anti join.
    """
    return to_store(batch).join(stored.select(*KEY), KEY, "left_anti").select(*BAR_COLUMNS)


def detect_changed_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored keys the batch would change, with the names of differing columns."""
    m = _matched(stored, batch)
    return m.where(changed()).select(*KEY, changed_columns().alias("changed"))


def _resolved(prefix_when_changed: str = "new_", prefix_else: str = "old_") -> list[Column]:
    is_changed = changed()
    return [
        F.when(is_changed, F.col(prefix_when_changed + c)).otherwise(F.col(prefix_else + c)).alias(c)
        for c in VALUES + ["curr_timestamp"]
    ]


def update_changed_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows matched by the batch after the update.

    Changed rows take the batch's five values and stamp; the others keep their
    stored values and their old stamp.
    """
    return _matched(stored, batch).select(*KEY, *_resolved()).select(*BAR_COLUMNS)


def upsert_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The whole table after merging the batch.

    Stored rows are left-joined to the batch, so unmatched history streams
    through untouched; new keys come from an anti join against the stored
    keys only.  Merging the same batch again changes nothing.
    """
    new = _prefixed(to_store(batch), "new_")
    joined = _prefixed(stored, "old_").join(new, KEY, "left")
    is_changed = changed()
    kept = joined.select(
        *KEY,
        *[
            F.when(is_changed, F.col("new_" + c)).otherwise(F.col("old_" + c)).alias(c)
            for c in VALUES + ["curr_timestamp"]
        ],
    ).select(*BAR_COLUMNS)
    return kept.unionByName(insert_new_bars(stored, batch))


def merge_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One row: how many batch rows would be inserted, updated or left unchanged,
    and how many stored rows the batch does not touch.

    Built from the same joins as the upsert (the history streams against the
    batch; only stored key columns feed the anti join), with each count a
    scalar subquery, so no full outer join shuffles the history.
    """
    m = _matched(stored, batch)
    is_changed = changed()
    matched = m.agg(
        F.count_if(is_changed).alias("updated"), F.count_if(~is_changed).alias("unchanged"), F.count(F.lit(1)).alias("n")
    )
    inserted = insert_new_bars(stored, batch).select(F.count(F.lit(1)))
    stored_rows = stored.select(F.count(F.lit(1)))
    spark = batch.sparkSession
    return spark.range(1).select(
        inserted.scalar().alias("inserted"),
        matched.select("updated").scalar().alias("updated"),
        matched.select("unchanged").scalar().alias("unchanged"),
        (stored_rows.scalar() - matched.select("n").scalar()).alias("retained"),
    )


def merge_preview(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` would do to each of its rows, with the stored and the new values.

    ``action`` is insert, update or leave.  As in the merge itself, the
    history streams against the batch.
    """
    old, new = [f"old_{c}" for c in VALUES], [f"new_{c}" for c in VALUES]
    action = F.when(changed(), "update").otherwise("leave").alias("action")
    matched = _matched(stored, batch).select(action, *KEY, *old, *new)
    absent = [F.lit(None).cast(stored.schema[c].dataType).alias(f"old_{c}") for c in VALUES]
    inserted = insert_new_bars(stored, batch)
    return matched.unionByName(inserted.select(F.lit("insert").alias("action"), *KEY, *absent, *[F.col(c).alias(f"new_{c}") for c in VALUES]))
