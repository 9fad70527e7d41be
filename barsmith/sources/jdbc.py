"""Bars in a relational database over JDBC.

Writes a bar table with explicit column types (``ticker`` as VARCHAR so that
keys like ``0417`` keep their text) and reads it back with a partitioned
read, so a large table is fetched by many tasks in parallel instead of one
connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types used when the table is created by the write.
BAR_COLUMN_TYPES = "ticker VARCHAR(32)"


def write_bars(bars: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``bars`` to ``table``; ``mode='overwrite'`` replaces it whole."""
    (
        bars.write.mode(mode)
        .option("createTableColumnTypes", BAR_COLUMN_TYPES)
        .jdbc(url, table, properties=properties or {})
    )


def read_bars(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = "volume",
    lower: int = 0,
    upper: int = 1 << 40,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table`` back, split into ``partitions`` range reads.

    Stamps are read as zone-less timestamps.  Without a partition column the
    read is a single query.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    props = dict(properties or {})
    if partition_column:
        return reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=partitions,
            properties=props,
        )
    return reader.jdbc(url, table, properties=props)
