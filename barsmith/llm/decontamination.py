"""Benchmark passages inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A window is a set
of word shingles, and a document contains the window only if it has all of
them, so one necessary shingle is enough to find every candidate: the rarest
over the whole corpus.  Where a document has it, the shingle's place in the
window fixes where the window would start; candidates that don't fit into the
document are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.session import materialize

SHINGLE = 3
# Letters and digits stay (A-Z in lower case), as do all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class PassageIndex:
    """Windows of some benchmark items; word ids start at 1, and 0 is any other word."""

    words: dict[bytes, int]
    items: list[str]
    starts: np.ndarray  # of each window in ``flat``
    lengths: np.ndarray
    owners: np.ndarray  # item number per window
    flat: np.ndarray  # word ids of all items
    keys: np.ndarray = None  # shingle codes, sorted
    first: np.ndarray = None  # bounds of each key's windows in the next two
    windows: np.ndarray = None
    places: np.ndarray = None  # of the key in the window

    def codes(self, ids: np.ndarray, size: int) -> np.ndarray:
        """A number per shingle of ``size`` words, by its first word; 0 if a word is unknown."""
        base, n = len(self.words) + 1, len(ids) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        code, known = ids[:n].astype(np.int64), ids[:n] > 0
        for i in range(1, size):
            code = code * base + ids[i : n + i]
            known &= ids[i : n + i] > 0
        return np.where(known, code * SHINGLE + size - 1, 0)

    def shingle_sizes(self) -> list[int]:
        return sorted({min(SHINGLE, n) for n in self.lengths.tolist()})

    def of_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every window's shingles as ``(window, place, code)``."""
        found = []
        for size in self.shingle_sizes():
            codes = self.codes(self.flat, size)
            chosen = np.flatnonzero(np.minimum(self.lengths, SHINGLE) == size)
            counts = self.lengths[chosen] - size + 1
            window = np.repeat(chosen, counts)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found.append((window, place, codes[self.starts[window] + place]))
        return tuple(np.concatenate(x) for x in zip(*found))


def index_items(items: list[tuple[str, str | None]], window: int) -> PassageIndex | None:
    words: dict[bytes, int] = {}
    names, starts, lengths, owners, flat = [], [], [], [], []
    for name, text in items:
        ids = [words.setdefault(w, len(words) + 1) for w in words_of(text)]
        if ids:
            n = min(window, len(ids))
            count = len(ids) - n + 1
            starts += range(len(flat), len(flat) + count)
            lengths += [n] * count
            owners += [len(names)] * count
            names.append(name)
            flat += ids
    if not names:
        return None
    return PassageIndex(words, names, np.array(starts), np.array(lengths), np.array(owners), np.array(flat, np.int64))


def _word_ids(texts: pd.Series, words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts' words with a gap after each text, and the bounds of the texts."""
    ids, counts = [], []
    for text in texts:
        found = words_of(text)
        counts.append(len(found) + 1)
        ids.append(np.fromiter(map(words.get, found, repeat(0)), np.int64, len(found)))
        ids.append(np.zeros(1, np.int64))
    return np.concatenate(ids) if ids else np.zeros(0, np.int64), np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def _slices(texts: pd.Series, rows: int = 1000):
    for at in range(0, len(texts), rows):
        yield texts.iloc[at : at + rows]


def use_rarest_shingles(docs: DataFrame, text: str, index: PassageIndex) -> None:
    """Count the windows' shingles in all documents and key each window by its rarest one."""
    window, place, code = index.of_windows()
    known = np.unique(code)
    sent = docs.sparkSession.sparkContext.broadcast((index, known))

    def count(batches):
        learned, codes = sent.value
        totals = np.zeros(len(codes), np.int64)
        for batch in batches:
            for part in _slices(batch[text]):
                ids, _ = _word_ids(part, learned.words)
                for size in learned.shingle_sizes():
                    seen = learned.codes(ids, size)
                    seen = seen[seen > 0]
                    at = np.minimum(np.searchsorted(codes, seen), len(codes) - 1)
                    totals += np.bincount(at[codes[at] == seen], minlength=len(codes))
        at = np.flatnonzero(totals)
        yield pd.DataFrame({"shingle": at, "n": totals[at]})

    counts = np.zeros(len(known), np.int64)
    for shingle, n in docs.select(text).mapInPandas(count, "shingle long, n long").groupBy("shingle").sum("n").collect():
        counts[shingle] = n  # as many rows as the block has shingles
    order = np.lexsort((place, counts[np.searchsorted(known, code)], window))
    rarest = order[np.concatenate(([True], np.diff(window[order]) > 0))]
    rarest = rarest[np.argsort(code[rarest], kind="stable")]
    index.keys, first = np.unique(code[rarest], return_index=True)
    index.first = np.append(first, len(rarest))
    index.windows, index.places = window[rarest], place[rarest]


def _occurrences(index: PassageIndex, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window in ``ids``, and the window."""
    starts, windows = [], []
    for size in index.shingle_sizes():
        codes = index.codes(ids, size)
        at = np.flatnonzero(codes)
        key = np.minimum(np.searchsorted(index.keys, codes[at]), len(index.keys) - 1)
        match = index.keys[key] == codes[at]
        at, key = at[match], key[match]
        counts = index.first[key + 1] - index.first[key]
        for low in range(0, len(at), 100_000):  # bounded room for the candidates
            part = slice(low, low + 100_000)
            n = counts[part]
            entry = np.arange(n.sum()) + np.repeat(index.first[key[part]] - np.cumsum(n) + n, n)
            window = index.windows[entry]
            start = np.repeat(at[part], n) - index.places[entry]
            text = np.searchsorted(bounds, np.repeat(at[part], n), side="right") - 1
            fits = (start >= bounds[text]) & (start + index.lengths[window] < bounds[text + 1])
            start, window = start[fits], window[fits]
            for i in range(int(index.lengths.max())):
                inside = i < index.lengths[window]
                same = ~inside | (ids[np.minimum(start + i, len(ids) - 1)] == index.flat[np.minimum(index.starts[window] + i, len(index.flat) - 1)])
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
    return (np.concatenate(starts), np.concatenate(windows)) if starts else (np.zeros(0, np.int64),) * 2


def _marked(texts: pd.Series, index: PassageIndex | None, before: pd.DataFrame | None) -> pd.DataFrame:
    """Words, runs of hit words and items of each text, added to those of earlier blocks."""
    ids, bounds = _word_ids(texts, index.words if index else {})
    spans = [np.zeros(0, np.int64)] * len(texts) if before is None else [np.asarray(s) for s in before["spans"]]
    items = [set() for _ in texts] if before is None else [set(i) for i in before["items"]]
    if index:
        start, window = _occurrences(index, ids, bounds)
        text = np.searchsorted(bounds, start, side="right") - 1
        for t in np.unique(text).tolist():
            own = text == t
            change = np.zeros(bounds[t + 1] - bounds[t] + 1, np.int64)
            np.add.at(change, start[own] - bounds[t], 1)
            np.add.at(change, start[own] - bounds[t] + index.lengths[window[own]], -1)
            np.add.at(change, spans[t][::2], 1)
            np.add.at(change, spans[t][1::2], -1)
            spans[t] = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(change) > 0)).astype(np.int8)))
            items[t].update(index.items[i] for i in np.unique(index.owners[window[own]]))
    return pd.DataFrame({"n_words": np.diff(bounds) - 1, "spans": spans, "items": [sorted(i) for i in items]})


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 13, block_words: int = 1_000_000) -> tuple[DataFrame, Column]:
    """Benchmark windows in every document: ``docs``, and a column on it.

    The column is a struct of ``n_words``, ``spans`` (start and end of each
    run of hit words, in turn) and ``items`` (ids, as strings in order, of the
    items with a window in the text).  An item with fewer words than
    ``window`` is one window; one without words is none.  NULL texts have no
    words, items that share an id count as one, and a NULL id counts as empty.

    Items are handled in blocks of at most ``block_words`` words, so what is
    sent to each task stays bounded; every block but the last writes the
    documents with its marks to the shared folder.
    """
    schema = "n_words long, spans array<long>, items array<string>"
    blocks, block, held = [], [], 0
    for name, content in benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), item_text).toLocalIterator():
        n = len(words_of(content))
        if block and held + n > block_words:
            blocks.append(block)
            block, held = [], 0
        block.append((name, content))
        held += n
    blocks.append(block)

    before = None
    for number, entries in enumerate(blocks):
        index = index_items(entries, window)
        if index:
            use_rarest_shingles(docs, text, index)
        sent = docs.sparkSession.sparkContext.broadcast(index)
        if before is None:

            @F.pandas_udf(schema)
            def mark(texts: pd.Series) -> pd.DataFrame:
                return pd.concat([_marked(part, sent.value, None) for part in _slices(texts)] or [_marked(texts, None, None)], ignore_index=True)

            column = mark(docs[text])
        else:

            @F.pandas_udf(schema)
            def mark_more(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
                return _marked(texts, sent.value, earlier)

            column = mark_more(docs[text], docs[before])
        if number < len(blocks) - 1:
            columns = [c for c in docs.columns if c != before]
            before = "_".join(["passages", *columns])
            docs = materialize(docs.select(*columns, column.alias(before)), "decontamination")
    return docs, column
