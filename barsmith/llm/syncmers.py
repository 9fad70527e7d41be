"""Document fingerprints from closed syncmers, in DataFrame operations only.

A text is its sequence of characters without white space, in lower case.  A
run of ``RUN`` characters is a closed syncmer if the smallest hash among the
``GRAMS`` character groups in it is that of its first or last one.  Whether a
run is chosen depends on the run alone, so equal passages give equal anchors
wherever they stand, and no gap between anchors is longer than a run.  The
fingerprint has all anchors of a text with their positions; two texts are alike
as far as their anchors match in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
GRAMS = 16
RUN = GRAM + GRAMS - 1
HEX_DIGITS = 16
LOW = 0xFFFFFFFF


def _let(body: str, **values: str) -> str:
    """SQL for ``body`` with names for values; each value may use the names before it."""
    for name, value in reversed(values.items()):
        body = f"get(transform(array({value}), {name} -> {body}), 0)"
    return body


def squeezed(text: Column | str) -> Column:
    """A text's characters in lower case, each by itself: the two that depend on others or become two are replaced first."""
    letters = F.regexp_replace(text, r"\s+", "")
    return F.lower(F.replace(F.replace(letters, F.lit("Σ"), F.lit("σ")), F.lit("İ"), F.lit("i")))


def anchors(letters: str) -> Column:
    """The closed syncmers of a column without white space, in order: position in the upper 32 bits, hash in the lower."""
    least = "transform({0}, (x, i) -> least(x, get({0}, i + {1}), get({0}, i + 2 * {1}), get({0}, i + 3 * {1})))"
    ends = f"get(least16, i) = get(grams, i) OR get(least16, i) = get(grams, i + {GRAMS - 1})"
    run = ", ".join(f"get(grams, i + {n})" for n in (*range(0, GRAMS - 1, GRAM), GRAMS - 1))
    found = _let(
        f"transform(filter(sequence(0, size(grams) - {RUN}), i -> {ends}), i -> shiftleft(CAST(i AS bigint), 32) | shiftrightunsigned(xxhash64({run}), 32))",
        chars=f"split(`{letters}`, '')",
        grams="transform(chars, (c, i) -> xxhash64(c, get(chars, i + 1), get(chars, i + 2), get(chars, i + 3)))",
        least4=least.format("grams", 1),
        least16=least.format("least4", 4),
    )
    return F.expr(f"IF(length(`{letters}`) < {RUN}, CAST(array() AS array<bigint>), {found})")


def or_whole(found: str, letters: Column) -> Column:
    """Anchors of a text; one that has none, but isn't empty, is an anchor as a whole."""
    whole = F.array(F.shiftrightunsigned(F.xxhash64(letters), 32))
    return F.when(F.size(found) == 0, F.when(letters != "", whole).otherwise(F.col(found))).otherwise(F.col(found))


def as_text(fingerprint: str) -> Column:
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), HEX_DIGITS, "0")), ""))


def _numbered(fingerprint: str) -> str:
    """Hashes in text order, made different by how often each has occurred before."""
    at = f"CAST(z & {LOW} AS int)"
    numbered = _let(
        f"transform(back, z -> (get(sorted, {at}) & {~LOW}) | get(earlier, {at}))",
        sorted=f"sort_array(transform({fingerprint}, (v, i) -> shiftleft(v, 32) | i))",
        firsts="filter(sequence(0, size(sorted) - 1), t -> t = 0 OR shiftright(get(sorted, t), 32) != shiftright(get(sorted, t - 1), 32))",
        earlier="flatten(transform(firsts, (t, n) -> sequence(0, coalesce(get(firsts, n + 1), size(sorted)) - t - 1)))",
        back="sort_array(transform(sorted, (v, t) -> shiftleft(v, 32) | t))",
    )
    return f"IF(size({fingerprint}) = 0, CAST(array() AS array<bigint>), {numbered})"


def _in_order() -> str:
    """Length of the longest sequence that ``ours`` and ``theirs``, two orders of the same values, have in common.

    Values that follow each other in both orders are taken together.
    """
    best = f"coalesce(array_max(transform(filter(ends, e -> shiftright(e, 32) < get(place, t)), e -> e & {LOW})), 0)"
    length = "(coalesce(get(starts, n + 1), size(place)) - t)"
    steps = f"aggregate(sequence(0, size(starts) - 1), CAST(array() AS array<bigint>), (ends, n) -> {_let(f'concat(ends, array(shiftleft(CAST(get(place, t) + {length} - 1 AS bigint), 32) | ({length} + {best})))', t='get(starts, n)')})"
    return _let(
        f"array_max(transform({steps}, e -> e & {LOW}))",
        pairs="sort_array(zip_with(sort_array(transform(ours, (v, i) -> struct(v, i AS i))), sort_array(transform(theirs, (v, i) -> struct(v, i AS i))), (x, y) -> shiftleft(CAST(x.i AS bigint), 32) | y.i))",
        place=f"transform(pairs, v -> CAST(v & {LOW} AS int))",
        starts="filter(sequence(0, size(place) - 1), t -> t = 0 OR get(place, t) != get(place, t - 1) + 1)",
    )


def likeness(a: str, b: str) -> Column:
    """Share of the anchors of two texts that match in the same order; 1 for two texts without any.

    The n-th occurrence of an anchor in one text answers to the n-th in the other.
    """
    # What both start with matches in any case; most other texts then have nothing in common.
    matched = _let(
        f"IF(ours = theirs, size(ours), {_in_order()})",
        x=_numbered("a"),
        y=_numbered("b"),
        ours="array_intersect(x, y)",
        theirs="array_intersect(y, x)",
    )
    hashes = f"transform({{}}, v -> v & {LOW})"
    common = _let(
        f"same + IF(arrays_overlap({hashes.format('a')}, {hashes.format('b')}), {matched}, 0L)",
        same=f"coalesce(nullif(array_position(zip_with(`{a}`, `{b}`, (v, w) -> v <=> w), false), 0) - 1, size(`{a}`))",
        a=f"slice(`{a}`, CAST(same + 1 AS int), size(`{a}`))",
        b=f"slice(`{b}`, CAST(same + 1 AS int), size(`{b}`))",
    )
    share = _let(f"IF(size(`{a}`) + size(`{b}`) = 0, 1D, common / CAST(size(`{a}`) + size(`{b}`) - common AS double))", common=common)
    return F.expr(share)


def in_ranges(texts: DataFrame, ranges: int) -> DataFrame:
    """Rows (key, ...) dealt to key ranges, each closed by the row that follows it.

    In descending key order, a range is followed by the first row of the next
    one, and the last range by the first row of all.  These copies are marked
    ``edge``; with them, the row after each row is found within its range, and
    no window spans the whole table.
    """
    bounds = sorted(set(texts.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    place = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    placed = texts.withColumn("range", place)
    firsts = sorted(((r["range"], r["first"]) for r in placed.groupBy("range").agg(F.max("key").alias("first")).collect()), reverse=True)  # a row per range
    kind = texts.schema["key"].dataType
    lead, closes = [F.lit(None).cast(kind)] * (len(bounds) + 1), [F.lit(None).cast("int")] * (len(bounds) + 1)
    for (before, _), (after, first) in zip(firsts, firsts[1:] + firsts[:1]):
        lead[after], closes[after] = F.lit(first).cast(kind), F.lit(before)
    copies = placed.where(F.get(F.array(*lead), F.col("range")).eqNullSafe(F.col("key"))).withColumn("range", F.get(F.array(*closes), F.col("range")))
    return placed.withColumn("edge", F.lit(False)).union(copies.withColumn("edge", F.lit(True)))


def with_joined_anchors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``edited_anchors``, those of ``head`` and ``tail`` put together.

    ``head`` starts the text of ``anchors`` and ``tail`` that of
    ``next_anchors``, so only runs across the joint are new.
    """
    rows = rows.withColumn("head_letters", squeezed("head")).withColumn("tail_letters", squeezed("tail"))
    rows = rows.withColumn("joint", F.concat(F.right("head_letters", F.lit(RUN - 1)), F.left("tail_letters", F.lit(RUN - 1))))
    rows = rows.withColumn("joint_anchors", anchors("joint")).withColumn("cut", F.length("head_letters").cast("long"))
    within = "filter({}, v -> shiftright(v, 32) + {} <= {})"
    moved = "transform({}, v -> v + shiftleft({}, 32))"
    parts = [
        within.format("anchors", RUN, "cut"),
        moved.format("joint_anchors", f"greatest(cut - {RUN - 1}, 0L)"),
        moved.format(within.format("next_anchors", RUN, "length(tail_letters)"), "cut"),
    ]
    return rows.withColumn("edited_anchors", F.expr(f"concat({', '.join(parts)})"))


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprints of all texts and of edited copies that end like the next document starts.

    An edited text has its last third replaced by the beginning of the next
    document in descending key order.  Returns ``key, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``: the likeness of
    a text to its edited copy and to the next document.  NULL texts count as
    empty; keys must be numbers and may repeat.
    """
    ranges = ranges or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # Texts move to their ranges before they get anchors, which are larger.
    rows = in_ranges(texts, ranges).repartition("range").withColumn("letters", squeezed("text"))
    rows = rows.withColumn("anchors", anchors("letters")).drop("letters")
    order = Window.partitionBy("range").orderBy("edge", F.col("key").desc(), F.xxhash64("text").desc(), F.col("text").desc())
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("next_anchors", F.lead("anchors").over(order)).where("NOT edge")
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    rows = rows.withColumn("head", F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int"))).withColumn("tail", F.substring("next_text", F.lit(1), third))
    rows = with_joined_anchors(rows)
    rows = rows.select(
        "key",
        "n_chars",
        F.sha2(F.concat("head", "tail"), 256).alias("edited_sha256"),
        or_whole("anchors", squeezed("text")).alias("print"),
        or_whole("edited_anchors", F.concat("head_letters", "tail_letters")).alias("edited_print"),
        or_whole("next_anchors", squeezed("next_text")).alias("next_print"),
    )
    return rows.select(
        F.col("key").alias(key),
        "n_chars",
        "edited_sha256",
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )
