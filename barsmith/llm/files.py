"""Files of a job's own format, written and read by tasks in a shared folder."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder or file named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@contextmanager
def new_file(folder: str, number: int, suffix: str):
    """``(path, stream)`` of a file that no other attempt of the task writes.

    Readers take the paths that the successful attempts returned, so a file
    left half-written by a lost executor is never read.
    """
    path = f"{folder}/{number:06d}-{uuid.uuid4().hex[:8]}{suffix}"
    system, inner = file_system(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner) as stream:
        yield path, stream


def read_each(spark: SparkSession, paths: list, read, schema: str) -> DataFrame:
    """One task per entry of ``paths``: the record batches that ``read(entry)`` yields."""

    def per_task(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield from read(paths[i])

    return spark.range(0, len(paths), 1, max(1, len(paths))).mapInArrow(per_task, schema)


def sampled(rows: DataFrame, key: str, text: str, count: int) -> DataFrame:
    """At most ``count`` rows with a text below 64 KB, picked by a hash of their key.

    The keys are picked first, so tasks send the driver keys, not texts.
    """
    keys = rows.select(F.col(key).alias("picked_key")).where("picked_key IS NOT NULL")
    picked = keys.orderBy(F.xxhash64("picked_key"), "picked_key").limit(count).distinct()
    chosen = rows.join(F.broadcast(picked), rows[key] == picked.picked_key, "left_semi")  # ``count`` keys at most
    return chosen.where(F.octet_length(text) < 1 << 16).limit(count)


def trained_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary for records like ``samples``; empty if they are too few to learn from."""
    if len(samples) < 8:
        return b""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_of(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def rows_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
