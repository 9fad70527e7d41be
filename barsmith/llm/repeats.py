"""Removal of long passages that occur more than once in a corpus.

Every string of ``length`` bytes that starts at two or more places is removed
wherever it occurs, and on request every such string of more than a number of
words, however short these are.  Suffixes are compared from anchors only: in each such
string, the short piece with the smallest hash is an anchor, so equal strings
have it at the same place.  Anchors with equal pieces meet; how
far their surroundings agree to the left and to the right is found by sorting
them with deep-shallow sorting.  Matches never cross documents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.suffixes import deep_shallow_order, padded_rows, shared_lengths
from barsmith.session import materialize

BLOCK_BYTES = 1 << 21
GROUP_ROWS = 20_000  # surroundings compared at a time
FACTOR = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest()[:8] for i in range(256)), np.uint64)
MIX = np.uint64(0xD6E8FEB86659FD93)
WORD_BYTES = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def shortest(length: int, words: int | None) -> int:
    """Bytes of the shortest string that can count: ``length``, or one-letter words and the spaces between them."""
    return length if words is None else min(length, 2 * words + 1)


def piece_bytes(length: int, words: int | None = None) -> int:
    return max(1, min(64, length // 4, shortest(length, words)))


def _powers(factor: int, n: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(n, factor, np.uint64), dtype=np.uint64)))


class AnchorFinder:
    """Anchors of texts, with hashes of their piece and of all that can matter around it."""

    def __init__(self, length: int, words: int | None = None):
        self.length, self.words, self.piece = length, words, piece_bytes(length, words)
        self.reach = length - self.piece
        self.up, self.down = _powers(FACTOR, 1 << 12), _powers(pow(FACTOR, -1, 1 << 64), 1 << 12)

    def _wordy(self, data: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Ends of the strings below ``length`` bytes, starting from ``low`` up to ``high``, that just have more than ``words`` words."""
        edges = np.flatnonzero(np.diff(WORD_BYTES[data], prepend=False, append=False))
        stop = edges[::2][self.words :] + 1
        start = edges[1::2][: len(stop)] - 1
        wanted = (start >= low) & (start < high) & (stop - start < self.length)
        return start[wanted], stop[wanted]

    def _block(self, data: np.ndarray, low: int, high: int) -> tuple[np.ndarray, ...]:
        """Anchors of the strings that start from ``low`` up to ``high``."""
        base = max(0, low - self.reach)
        data = data[base : high + self.length + self.reach]
        if len(data) > len(self.up) - 1:
            self.up, self.down = _powers(FACTOR, 2 * len(data)), _powers(pow(FACTOR, -1, 1 << 64), 2 * len(data))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], dtype=np.uint64)))

        def hashed(start, stop):
            value = (sums[stop] - sums[start]) * self.down[start]
            value = (value ^ (value >> np.uint64(32))) * MIX
            return value ^ (value >> np.uint64(29))

        first = low - base
        last = min(high - base, len(data) - self.length + 1)
        starts = np.arange(first, min(high - base + self.length - 1, len(data)) - self.piece + 1)
        pieces = hashed(starts, starts + self.piece)
        # Smallest hash of each string's pieces, the leftmost of equals: minima from both ends of blocks as wide as a string has pieces.
        width = self.length - self.piece + 1
        ranked = (pieces >> np.uint64(28) << np.uint64(28)) | np.arange(len(pieces), dtype=np.uint64)
        by_width = np.concatenate((ranked, np.full(-len(ranked) % width, ~np.uint64(0)))).reshape(-1, width)
        ahead = np.minimum.accumulate(by_width, axis=1).ravel()
        behind = np.minimum.accumulate(by_width[:, ::-1], axis=1)[:, ::-1].ravel()
        n = max(0, last - first)
        lowest = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
        if self.words is not None:
            start, stop = self._wordy(data, first, high - base)
            ranges = np.column_stack((start - first, stop - self.piece + 1 - first)).ravel()
            lowest = np.concatenate((lowest, np.minimum.reduceat(np.append(ranked, ~np.uint64(0)), ranges)[::2]))
        chosen = np.unique(lowest & np.uint64((1 << 28) - 1)).astype(np.int64)
        at = starts[chosen]
        left, right = np.maximum(at - self.reach, 0), np.minimum(at + self.piece + self.reach, len(data))
        around = hashed(left, right) ^ ((at - left).astype(np.uint64) << np.uint64(20)) ^ (right - at).astype(np.uint64)
        return at + base, pieces[chosen].view(np.int64), around.view(np.int64)

    def find(self, text: bytes) -> tuple[np.ndarray, ...]:
        """``(place, piece, around)``; a text too short for any string has none."""
        data = np.frombuffer(text, np.uint8)
        strings = len(data) - shortest(self.length, self.words) + 1
        if strings < 1:
            return (np.zeros(0, np.int64),) * 3
        blocks = [self._block(data, low, min(low + BLOCK_BYTES, strings)) for low in range(0, strings, BLOCK_BYTES)]
        if len(blocks) == 1:
            return blocks[0]
        found = np.unique(np.column_stack([np.concatenate(x) for x in zip(*blocks)]), axis=0)
        return found[:, 0], found[:, 1], found[:, 2]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def packed(text: Column) -> Column:
    """Texts compressed one by one; joins move a third less than with the shuffle's own compression."""

    @F.pandas_udf("binary")
    def compressed(texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(level=1).compress
        return pd.Series([t if t is None else pack(_bytes(t)) for t in texts], dtype=object)

    return compressed(text)


def _anchors(rows: DataFrame, length: int, words: int | None) -> DataFrame:
    """``(doc, place, piece, around)`` for all anchors of ``rows`` (doc, text)."""

    def find(batches):
        finder = AnchorFinder(length, words)
        for batch in batches:
            found = [finder.find(_bytes(t)) for t in batch.column("text").to_pylist()]
            counts = [len(f[0]) for f in found]
            columns = [np.concatenate([f[i] for f in found]) for i in range(3)] if found else [np.zeros(0, np.int64)] * 3
            docs = np.repeat(batch.column("doc").to_numpy(zero_copy_only=False), counts)
            yield pa.record_batch([docs, *columns], names=["doc", "place", "piece", "around"])

    return rows.mapInArrow(find, "doc long, place long, piece long, around long")


def _inner_words(piece: bytes) -> int:
    """Words that start after a piece's first byte, times four, and in the last bits whether its last and first bytes belong to words."""
    first, last = not piece[:1].isspace(), not piece[-1:].isspace()
    return (len(piece.split()) - first) << 2 | last << 1 | first


def _word_counter(before: np.ndarray, after: np.ndarray, inner: np.ndarray):
    """A function of rows and reaches to the left and right, giving the words in between, cut ones included."""
    small = np.min_scalar_type(max(before.shape[1], after.shape[1]))
    left = np.column_stack(((inner & 1).astype(bool), WORD_BYTES[before]))
    right = np.column_stack(((inner & 2).astype(bool), WORD_BYTES[after]))
    to_left, to_right = left.astype(small), np.zeros(right.shape, small)
    to_left[:, 1:] += np.cumsum(left[:, :-1] & ~left[:, 1:], axis=1, dtype=small)
    to_right[:, 1:] = np.cumsum(right[:, 1:] & ~right[:, :-1], axis=1, dtype=small)
    return lambda row, l, r: (inner[row] >> 2) + to_left[row, l] + to_right[row, r]


def _furthest(own: tuple, other: tuple, bound: np.ndarray, enough) -> np.ndarray:
    """How far each string agrees with one whose other side agrees far enough, or -1.

    ``own`` and ``other`` are ``(order, shared, rows, lengths)`` of both
    sides, ``bound`` is how far the other side agrees with any string, and
    ``enough`` tells for strings and how far both sides agree whether that counts.
    Neighbours in sorted order agree furthest, so the search moves away from
    each string until no longer match is possible.
    """
    order, shared = own[:2]
    best = np.full(len(order), -1)
    for step in (1, -1):
        active, agree, distance = np.arange(len(order)), np.full(len(order), 1 << 30), 0
        while len(active):
            distance += 1
            met = active + step * distance
            inside = (met >= 0) & (met < len(order))
            active, agree, met = active[inside], agree[inside], met[inside]
            agree = np.minimum(agree, shared[np.maximum(met, met - step)])
            a, b = order[active], order[met]
            going = (agree > best[a]) & enough(a, agree, bound[a])
            active, agree, a, b = active[going], agree[going], a[going], b[going]
            found = enough(a, agree, shared_lengths(other[2], other[3], a, b))
            best[a[found]] = agree[found]
    return best


def matched_reach(left: list[bytes], right: list[bytes], groups: np.ndarray, least: int, words: int | None, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far matches that agree in ``least`` bytes, both sides together, or in more than ``words`` words extend to each side; -1 without one.

    The left sides are given reversed, ``inner`` describes the pieces between
    the sides, and only strings of a group are compared.
    """
    width = max(32, max(map(len, left), default=0), max(map(len, right), default=0))
    sides, nearest = [], []
    for strings in (left, right):
        rows, lengths = padded_rows(strings, width)
        order, shared = deep_shallow_order(strings, rows, lengths, groups)
        bound = np.zeros(len(order), np.int64)
        bound[order] = np.maximum(shared, np.append(shared[1:], -1))
        sides.append((order, shared, rows, lengths))
        nearest.append(bound)
    counted = None if words is None else _word_counter(sides[0][2], sides[1][2], inner)

    def enough(row, l, r):
        return l + r >= least if counted is None else (l + r >= least) | (counted(row, l, r) > words)

    return _furthest(sides[0], sides[1], nearest[1], enough), _furthest(sides[1], sides[0], nearest[0], lambda row, r, l: enough(row, l, r))


def _partial_matches(texts: DataFrame, kinds: DataFrame, length: int, words: int | None) -> DataFrame:
    """``(around, left, right)`` for surroundings that occur once and match others in part.

    ``kinds`` has all surroundings once, with the piece in their middle and a
    place where they occur.  A piece with very many surroundings is compared in pairs of
    bounded groups, so no task holds all of them.
    """
    piece = piece_bytes(length, words)
    reach = length - piece
    several = kinds.groupBy("piece").agg(F.count("*").alias("kinds")).where("kinds > 1")
    several = several.select("piece", F.ceil(F.col("kinds") / GROUP_ROWS).cast("int").alias("parts"))
    fields = ["place", "piece", "around", "parts", "once"]
    wanted = kinds.join(several, "piece").select("piece", "around", "parts", (F.col("n") == 1).alias("once"), "doc", "place")
    wanted = wanted.groupBy("doc").agg(F.collect_set(F.struct(*fields)).alias("wanted"))

    def surroundings(batches):
        """A row per place wanted, a few thousand at a time."""
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("wanted")):
                text = unpack(text.as_py())
                for w in places.as_py():
                    at = w["place"]
                    rows.append((*map(w.get, fields), _inner_words(text[at : at + piece]), text[max(0, at - reach) : at][::-1], text[at + piece : at + length]))
                    if len(rows) >= 4000:
                        yield table(rows)
                        rows = []
            if rows:
                yield table(rows)

    def table(rows):
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int32(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[*fields, "inner", "before", "after"])

    long_texts = texts.where(F.octet_length("text") >= shortest(length, words)).select("doc", packed(F.col("text")).alias("text"))
    cut = long_texts.join(wanted, "doc").select("text", "wanted").mapInArrow(surroundings, "place long, piece long, around long, parts int, once boolean, inner int, before binary, after binary")
    part = F.expr("pmod(around, parts)")
    pairs = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.withColumn("low", F.least(part, "other")).withColumn("high", F.greatest(part, "other"))

    def compare(batches):
        """Whole groups at a time: rows come sorted by group."""
        waiting = pd.DataFrame()
        for batch in batches:
            waiting = pd.concat([waiting, batch], ignore_index=True)
            if len(waiting) >= GROUP_ROWS:
                keys = waiting[["piece", "low", "high"]]
                done = int((keys != keys.iloc[-1]).any(axis=1).to_numpy().nonzero()[0].max(initial=-1)) + 1
                if done:
                    yield solve(waiting.iloc[:done])
                    waiting = waiting.iloc[done:]
        if len(waiting):
            yield solve(waiting)

    def solve(rows):
        rows = rows.drop_duplicates(["piece", "low", "high", "around"])
        groups = rows.groupby(["piece", "low", "high"], sort=False).ngroup().to_numpy()
        left, right = matched_reach(rows["before"].tolist(), rows["after"].tolist(), groups, reach, words, rows["inner"].to_numpy())
        found = (left >= 0) & rows["once"].to_numpy()
        return pd.DataFrame({"around": rows["around"][found], "left": left[found], "right": right[found]})

    pairs = pairs.repartition("piece", "low", "high").sortWithinPartitions("piece", "low", "high")
    matches = pairs.select("piece", "low", "high", "around", "once", "inner", "before", "after").mapInPandas(compare, "around long, left long, right long")
    return matches.groupBy("around").agg(F.max("left").alias("left"), F.max("right").alias("right"))


def _with_spans(docs: DataFrame, key: str, text: str, length: int, words: int | None = None) -> tuple[DataFrame, Column, Column]:
    """``docs`` without the text, and its packed text and spans as columns of the same rows."""
    doc = F.xxhash64(key, text)
    texts = docs.select(doc.alias("doc"), F.col(text).alias("text"))
    anchors = materialize(_anchors(texts.where(F.octet_length("text") >= shortest(length, words)), length, words), "anchors")
    kinds = anchors.groupBy("around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place", "piece")).alias("first"))
    kinds = kinds.select("around", "n", "first.*")
    kinds = materialize(kinds, "anchors")
    piece = piece_bytes(length, words)
    reach = F.lit(length - piece).cast("long")
    whole = kinds.where("n > 1").select("around", reach.alias("left"), reach.alias("right"))
    matches = whole.union(_partial_matches(texts, kinds, length, words))
    spans = anchors.select("around", "doc", "place").join(matches, "around").selectExpr("doc AS spans_of", f"struct(greatest(place - left, 0) AS low, place + {piece} + right AS high) AS span")
    spans = spans.groupBy("spans_of").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    named = "_".join(["doc", *docs.columns])
    moved = docs.select(*[packed(docs[c]).alias(c) if c == text else docs[c] for c in docs.columns], doc.alias(named))
    return moved.join(spans, moved[named] == spans.spans_of, "left").drop(named, "spans_of"), moved[text], spans.spans


# Each of the following unpacks a text and works on it in one function: a task needs one Python worker then, not two.


def with_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, into: str = "repeats") -> DataFrame:
    """``docs`` with the spans that strings of ``length`` bytes cover which start more than once.

    The column ``into`` (replaced if present) has structs of ``low`` and
    ``high`` in UTF-8 bytes, sorted but overlapping, or NULL; :func:`merged`
    gives the maximal runs.  Repeats within one document count, overlapping
    ones too.  NULL and short texts have none, and neither the key nor the
    text needs to be unique.
    """

    @F.pandas_udf("string")
    def restored(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else t.decode("utf-8", "surrogatepass") for t in _unpacked(texts)], dtype=object)

    rows, data, spans = _with_spans(docs.drop(into), key, text, length)
    return rows.select(*[restored(data).alias(c) if c == text else docs[c] for c in docs.columns if c != into], spans.alias(into))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, words: int | None = None) -> DataFrame:
    """``docs`` whose texts lose every string of ``length`` bytes that starts more than once in the table.

    With ``words``, they also lose such strings of fewer bytes that have more
    than this number of words, parted by white space; a word cut at either end counts.
    A character that a cut goes through is dropped as a whole; NULL stays.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_kept_text(t, r) for t, r in zip(_unpacked(texts), spans)], dtype=object)

    rows, data, spans = _with_spans(docs, key, text, length, words)
    return rows.select(*[cleaned(data, spans).alias(c) if c == text else docs[c] for c in docs.columns])


def removals(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Per row, ``key`` and what :func:`without_repeats` does to its text, to the byte.

    ``n_bytes`` before, ``n_removed`` bytes in ``n_spans`` runs, and
    ``kept_sha256``, the digest of the bytes that stay.  NULL counts as empty.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for data, r in zip(_unpacked(texts), spans):
            data = data or b""
            runs = merged(r, len(data))
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), hashlib.sha256(without(data, runs)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows, data, spans = _with_spans(docs.select(key, text), key, text, length)
    return rows.select(docs[key], digest(data, spans).alias("removal")).select(key, "removal.*")


def _unpacked(texts: pd.Series):
    unpack = zstandard.ZstdDecompressor().decompress
    return (t if t is None else unpack(t) for t in texts)


def merged(spans, n: int) -> list[tuple[int, int]]:
    """Maximal runs of overlapping or touching spans, cut at ``n``."""
    runs: list[list[int]] = []
    for span in spans if spans is not None else ():
        low, high = span["low"], min(span["high"], n)
        if runs and low <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], high)
        else:
            runs.append([low, high])
    return [(a, b) for a, b in runs]


def without(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for low, high in runs:
        kept.append(data[at:low])
        at = high
    return b"".join([*kept, data[at:]])


def _kept_text(data: bytes | None, spans) -> str | None:
    if data is None:
        return None
    return data.decode("utf-8", "surrogatepass") if spans is None else without(data, merged(spans, len(data))).decode("utf-8", "ignore")


def text_without_repeats(text: str, repeats: str) -> Column:
    """Texts without the spans found by :func:`with_repeats`; a character that a span cuts goes as a whole, NULL stays."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_kept_text(t if t is None else _bytes(t), r) for t, r in zip(texts, spans)], dtype=object)

    return cleaned(text, repeats)
