"""Shards of near-equal bytes that keep documents with like metadata together.

A k-d tree splits the documents at weighted medians: of each part, the widest
metadata dimension is cut where both sides get bytes in proportion to their
number of shards, until a part is one shard.  The medians of all parts of a level are
found together, in sums over bins that close in on them, so only a bounded
number of sums leaves the executors.  DataFrame operations only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from barsmith.session import materialize

VALUE_BITS, TIE_BITS, COPY_BITS = 22, 40, 8
BINS = 4096
TOLERANCE = 0.001  # of a shard's bytes


@dataclass
class Part:
    """A node of the tree: the shards from ``first`` on, and where they are cut once that is known."""

    first: int
    shards: int
    dimension: int = 0
    cut: int | None = None
    children: tuple[Part, Part] | None = None

    def open_parts(self) -> list[Part]:
        """Parts still to be cut."""
        if self.children:
            return [p for child in self.children for p in child.open_parts()]
        return [self] if self.shards > 1 else []

    def place(self, at: Column) -> Column:
        """First shard of the part that a row with coordinates ``at`` is in."""
        if not self.children:
            return F.lit(self.first)
        below, above = self.children
        return F.when(at[self.dimension] < self.cut, below.place(at)).otherwise(above.place(at))

    def split(self, dimension: int, cut: int) -> None:
        half = self.shards // 2
        self.dimension, self.cut = dimension, cut
        self.children = Part(self.first, half), Part(self.first + half, self.shards - half)


def coordinate(value: Column, low: Column, high: Column, numeric: bool) -> Column:
    """``VALUE_BITS`` of a metadata value; NULL and NaN come first.

    Numbers keep their order, on a logarithmic scale between the table's least and
    greatest; other values are spread by a hash, so equal ones stay together.
    """
    if numeric:
        share = F.when(high > low, (value - low) / (high - low)).otherwise(0)
        level = (share * ((1 << VALUE_BITS) - 2)).cast("long") + 1
    else:
        level = F.greatest(F.lit(1), F.shiftrightunsigned(F.xxhash64(value), 64 - VALUE_BITS))
    return F.when(value.isNull(), 0).otherwise(level).cast("long")


def scaled(value: Column) -> Column:
    value = F.nullif(value.cast("double"), F.lit(float("nan")))
    return F.signum(value) * F.log1p(F.least(F.abs(value), F.lit(1e308)))


def _placed(docs: DataFrame, size: Column, dimensions: list[str], key: str) -> DataFrame:
    """``docs`` as a struct ``row``, with sizes, coordinates ``at`` and where each row was read.

    Rows that agree in a dimension are ordered by a hash of their key, and
    rows that share the key by where they were read.
    """
    kinds = [isinstance(docs.schema[d].dataType, NumericType) for d in dimensions]
    values = [scaled(F.col(d)) if numeric else F.col(d).cast("string") for d, numeric in zip(dimensions, kinds)]
    numbers = [v for v, numeric in zip(values, kinds) if numeric]
    bounds = iter(docs.agg(F.count("*"), *[f(v) for v in numbers for f in (F.min, F.max)]).first()[1:])
    limits = [(F.lit(next(bounds)), F.lit(next(bounds))) if numeric else (None, None) for numeric in kinds]
    order = F.monotonically_increasing_id()
    tie = F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 64 - TIE_BITS + COPY_BITS), COPY_BITS) + F.shiftrightunsigned(F.xxhash64(order), 64 - COPY_BITS)
    at = [F.shiftleft(coordinate(v, *limit, numeric), TIE_BITS) + tie for v, limit, numeric in zip(values, limits, kinds)]
    row = F.struct(*[docs[c] for c in docs.columns])
    return materialize(docs.select(row.alias("row"), size.cast("long").alias("size"), F.array(*at).alias("at"), F.spark_partition_id().alias("part"), order.alias("nth")), "shards")


def _cuts(rows: DataFrame, tree: Part, dimensions: int, total: int, shards: int) -> None:
    """Cut all open parts at the weighted median of their widest dimension."""
    parts = {p.first: p for p in tree.open_parts()}
    at = F.col("at")
    placed = rows.select("size", "at", tree.place(at).alias("place")).where(F.col("place").isin(list(parts)))
    extent = placed.groupBy("place").agg(F.sum("size").alias("size"), *[f(at[d]) for d in range(dimensions) for f in (F.min, F.max)])
    searches = {}
    for place, size, *ends in extent.collect():  # a row per part
        widest = max(range(dimensions), key=lambda d: ends[2 * d + 1] - ends[2 * d])
        searches[place] = {"dimension": widest, "low": ends[2 * widest], "high": ends[2 * widest + 1] + 1, "wanted": size * (parts[place].shards // 2) / parts[place].shards}
    for place in set(parts) - set(searches):  # no rows are left for these shards
        parts[place].split(0, 0)
    while searches:
        def of(name: str) -> Column:
            return F.element_at(F.create_map(*[F.lit(x) for place, s in searches.items() for x in (place, s[name])]), F.col("place"))

        for s in searches.values():
            s["step"] = -(-(s["high"] - s["low"]) // BINS)
        value = F.get("at", of("dimension"))
        near = placed.where(F.col("place").isin(list(searches))).where((value >= of("low")) & (value < of("high")))
        sums = near.groupBy("place", F.floor((value - of("low")) / of("step")).alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("place", "bin")
        bins: dict[int, list] = {place: [] for place in searches}
        for place, *found in sums.collect():  # ``BINS`` sums per part at most
            bins[place].append(found)
        for place, found in bins.items():
            s = searches[place]
            for number, size, count in found:
                if s["wanted"] < size or number == found[-1][0]:
                    break
                s["wanted"] -= size
            low = s["low"] + number * s["step"]
            high = min(s["high"], low + s["step"])
            if s["step"] == 1 or count == 1 or size <= TOLERANCE * total / shards:
                parts[place].split(s["dimension"], low if 2 * s["wanted"] < size else high)
                del searches[place]
            else:
                s["low"], s["high"] = low, high


def shard_documents(docs: DataFrame, size: Column, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the row's gapless number in its shard.

    ``size`` is what a row weighs.  Give the number of shards, or the bytes a
    shard should reach.  Sizes differ by little more than one document.
    Existing columns of these names are replaced.  All columns of ``docs`` are
    written once to the shared folder; leave out long texts where only the plan is
    needed.  An empty table stays empty; with fewer documents than shards, some
    shards get none.
    """
    rows = _placed(docs, size, dimensions, key)
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // (target_bytes or total or 1)))
    tree = Part(0, shards)
    while total and tree.open_parts():
        _cuts(rows, tree, len(dimensions), total, shards)
    placed = rows.select("row", "part", "nth", tree.place(F.col("at")).cast("int").alias("shard"))
    # Slots go on from part to part, so no task numbers a whole shard.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("shard", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("nth")) - 1
    numbered = placed.withColumn("within", within).join(counts, ["shard", "part"])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return numbered.select(*kept, "shard", (F.col("before") + F.col("within")).alias("slot"))
