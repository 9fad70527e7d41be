"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period that occurs at least twice
in it and that no neighbouring word continues.  Runs are found with an enhanced
suffix array.  For each interval of suffixes that share ``depth`` words, the
suffixes of all but its largest child are checked for a partner ``depth`` words
before or after them in the same interval: such a pair is a square, a passage
followed by itself.  The interval comes from the array of common prefixes, so no
tree is built.  Each run ends with one such square, which is then rotated to the
left as far as the words allow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 21  # texts whose words are sorted together; a longer text is sorted alone
LEAST = 12
NO_SQUARES = (np.zeros(0, np.int64),) * 2


def prefix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until all differ.

    Equal prefixes have equal ranks: the place of the first of them in sorted order.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    levels, width = [], 1
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    while True:
        levels.append(rank)
        shared = ~(fresh & np.append(fresh[1:], True))
        places = np.flatnonzero(shared)  # of suffixes that still have equals
        if not len(places):
            return levels
        suffixes = order[places]
        after = suffixes + width
        key = rank[suffixes] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        turn = np.argsort(key, kind="stable")
        key, order[places] = key[turn], suffixes[turn]
        fresh[places] = np.concatenate(([True], key[1:] != key[:-1]))
        rank = rank.copy()
        firsts = np.maximum.accumulate(np.where(fresh[places], places, 0))
        rank[order[places]] = firsts
        width *= 2


def shared_after(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes the suffixes ``a[i]`` and ``b[i]`` share from their start."""
    n, found = len(levels[0]), np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = a + found, b + found
        inside = (x < n) & (y < n)
        found += (inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])) << k
    return found


def shared_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes agree right before the places ``a[i] < b[i]``."""
    found = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x = a - found - (1 << k)
        found += ((x >= 0) & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(x + b - a, 0)])) << k
    return found


def prefix_intervals(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(before, first, low, high)`` of each place where neighbouring suffixes part.

    ``low`` and ``high`` bound the interval of suffixes that share at least as
    much as the neighbours do; ``before`` is where its child to the left starts,
    and ``first`` is the interval's first such place, which names it.
    """
    depths, n = shared.tolist(), len(shared)
    before, first, low, high = [0] * n, list(range(n)), [0] * n, [n] * n
    open_places, least = [], -1
    for p, depth in enumerate(depths):
        while least > depth:
            high[open_places.pop()] = p
            least = depths[open_places[-1]]
        if open_places:
            q = before[p] = open_places[-1]
            if least == depth:
                first[p], low[p] = first[q], low[q]
            else:
                low[p] = q
        open_places.append(p)
        least = depth
    return tuple(np.array(x) for x in (before, first, low, high))


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(start, period)`` of all squares that the code after them doesn't continue."""
    place = levels[-1]
    n = len(place)
    suffix = np.empty(n, np.int64)
    suffix[place] = np.arange(n)
    shared = np.concatenate(([-1], shared_after(levels, suffix[:-1], suffix[1:])))
    before, first, low, high = prefix_intervals(shared)
    parts = np.flatnonzero(shared > 0)
    if not len(parts):
        return NO_SQUARES
    # Children: what lies left of each place, and what lies right of an interval's last one.
    lasts = _last_places(parts, first)
    starts, ends = np.concatenate((before[parts], lasts)), np.concatenate((parts, high[lasts]))
    at = np.concatenate((parts, lasts))
    by_size = np.lexsort((starts - ends, first[at]))  # of each interval, the largest child first
    names = first[at[by_size]]
    smaller = by_size[np.concatenate(([False], names[1:] == names[:-1]))]
    starts, ends, at = starts[smaller], ends[smaller], at[smaller]
    sizes = ends - starts
    begin = np.repeat(starts, sizes)
    member = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin
    end, at = np.repeat(ends, sizes), np.repeat(at, sizes)
    depth, i = shared[at], suffix[member]
    found = []
    for partner, start in ((i + depth, i), (i - depth, i - depth)):
        inside = (partner >= 0) & (partner < n)
        met = place[np.where(inside, partner, 0)]
        hit = inside & (met >= low[at]) & (met < high[at]) & ((met < begin) | (met >= end))
        found.append((start[hit], depth[hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _last_places(parts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The last place of each interval."""
    order = np.argsort(first[parts], kind="stable")
    names = first[parts[order]]
    return parts[order[np.append(names[1:] != names[:-1], True)]]


def runs_of(codes: np.ndarray, least: int) -> np.ndarray:
    """``(start, end, period)`` of all runs of at least ``least`` codes, in order."""
    if len(codes) < 2:
        return np.zeros((0, 3), np.int64)
    levels = prefix_ranks(codes)
    start, period = squares(levels)
    end = start + 2 * period
    start = start - shared_before(levels, start, start + period)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A run of four passages is one of two double passages, too: the shortest period counts.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    new &= end - start >= least
    return np.column_stack((start, end, period))[new]


def may_have_runs(codes: np.ndarray, docs: np.ndarray, count: int, least: int) -> np.ndarray:
    """Which documents hold some passage of half of ``least`` words twice, as every run does."""
    width = max(1, least // 2)
    n = len(codes) - width + 1
    if n < 2:
        return np.zeros(count, bool)
    mixed, passage = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), np.zeros(n, np.uint64)
    mixed ^= mixed >> np.uint64(29)
    for k in range(width):
        passage = passage * np.uint64(0xD6E8FEB86659FD93) + mixed[k : k + n]
    passage ^= passage >> np.uint64(32)
    bits = np.uint64(64 - max(1, count.bit_length()))
    within = docs[:n] == docs[width - 1 :]
    named = np.sort((docs[:n].astype(np.uint64)[within] << bits) | (passage[within] & ((np.uint64(1) << bits) - np.uint64(1))))
    found = np.zeros(count, bool)
    found[(named[1:][named[1:] == named[:-1]] >> bits).astype(np.int64)] = True
    return found


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in one array, and how many each text has; NULL has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds, flat = split.offsets.to_numpy().astype(np.int64), split.flatten()
    kept = pc.not_equal(flat, "")
    before = np.concatenate(([0], np.cumsum(kept.to_numpy(zero_copy_only=False))))
    return flat.filter(kept), np.diff(before[bounds - bounds[0]])


def _collapsed(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repetitions."""
    words, counts = words_of(texts)
    first = np.cumsum(counts) - counts
    docs = np.repeat(np.arange(len(texts)), counts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) if len(words) else np.zeros(0, np.int64)
    chosen = np.flatnonzero(may_have_runs(codes, docs, len(texts), least)[docs]) if len(codes) else codes
    # The same word counts as another one in each document, so no passage is shared between them.
    runs = runs_of(docs[chosen] * (codes.max(initial=0) + 1) + codes[chosen], least)
    runs[:, :2] = np.column_stack((chosen[runs[:, 0]], chosen[runs[:, 1] - 1] + 1)) if len(runs) else runs[:, :2]
    steps = np.zeros(len(codes) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 1], -1)
    kept = np.cumsum(steps)[:-1] == 0
    bounds = np.concatenate(([0], np.cumsum(np.bincount(docs[kept], minlength=len(texts)))))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.filter(pa.array(kept))), " ")
    owner = docs[runs[:, 0]]
    columns = [runs[:, 0] - first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    values = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    edges = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(texts)))))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values), joined


def chunks(texts: pa.Array, most: int):
    """Slices of ``most`` bytes or of one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, low = np.cumsum(sizes), 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, "right")))
        yield texts.slice(low, high - low)
        low = high


def collapse_runs(text: Column | str, least: int = LEAST) -> Column:
    """Runs of a text's words, and the text without their repetitions.

    A struct of ``runs`` (structs of ``start``, ``length`` and ``period`` in
    words, by start and period) and ``text``: the words that stay, joined by a
    space.  Of a run, its first period stays unless another run drops it.
    Words are what ASCII white space separates; runs have at
    least ``least`` of them.  NULL and empty texts have no runs and become
    empty.
    """

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,text:string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        found = [_collapsed(part, least) for part in chunks(texts, CHUNK_BYTES)] or [_collapsed(texts, least)]
        return pa.StructArray.from_arrays([pa.concat_arrays(x) for x in zip(*found)], ["runs", "text"])

    return collapsed(text)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """Number of runs per document, its longest run, and digests of all runs and of the text without repetitions.

    Of equally long runs, the one that starts first counts, then the one
    with the shorter period.  Rows with equal or NULL keys are reported each.
    """
    found = docs.select(F.col(key), collapse_runs(text, least).alias("found")).select(key, "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
