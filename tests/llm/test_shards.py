"""Shards of made-up rows: equal bytes, gapless slots, and like metadata together."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barsmith.llm.shards import shard_documents

SCHEMA = "doc_id long, lang string, size double, slot string, bytes long"


def rows(n: int) -> list[tuple]:
    """A third of the rows share one key and all metadata; some values are NULL, NaN or infinite."""
    pick = random.Random(4)
    some = [(i, pick.choice(["aa", "bb", None]), pick.choice([None, float("nan"), float("inf"), -3.0, pick.random() * 1e6]), "x", pick.randint(8, 300)) for i in range(n)]
    return [*some, *[(7, "hot", 1.0, "x", 100)] * (n // 2), (None, None, None, None, 8)]


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    made = rows(2000)
    placed = shard_documents(spark.createDataFrame(made, SCHEMA).repartition(5), F.col("bytes"), ["lang", "size"], shards=7).toPandas()
    assert list(placed.columns) == ["doc_id", "lang", "size", "bytes", "shard", "slot"]
    assert len(placed) == len(made) and placed["bytes"].sum() == sum(r[4] for r in made)
    sizes = placed.groupby("shard")["bytes"].sum()
    assert list(sizes.index) == list(range(7)) and sizes.max() - sizes.min() <= 2 * 300
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])


def test_like_metadata_stays_together(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('source', id % 4) AS source", "id % 100 AS n", "10L AS bytes")
    placed = shard_documents(docs, F.col("bytes"), ["source"], shards=4)
    assert placed.groupBy("shard").agg(F.count_distinct("source").alias("n")).agg(F.max("n")).first()[0] <= 2
    assert placed.select("shard", "source").distinct().count() <= 7


def test_target_bytes_few_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "aa", 1.0, "x", 100) for i in range(60)], SCHEMA)
    assert shard_documents(docs, F.col("bytes"), ["lang", "size"], target_bytes=2000).select("shard").distinct().count() == 3
    few = shard_documents(docs.limit(2), F.col("bytes"), ["lang"], shards=24)
    assert few.count() == 2 and few.agg(F.max("shard")).first()[0] < 24
    assert shard_documents(docs.limit(0), F.col("bytes"), ["lang", "size"], shards=3).count() == 0
