"""Packing of token sequences into full training windows.

Documents are packed in pools of a few dozen windows.  Karmarkar-Karp
differencing spreads a pool's shorter documents over its windows: it
repeatedly merges the two partial partitions with the largest imbalance,
the fullest windows of one with the emptiest of the other, which leaves
near-equal windows.  If one exceeds the capacity, the window count rises.
The longest documents are cut to fill what remains.  Windows that can't be filled
go back to the pool, so each task leaves one unfilled window at most.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.tokens import default_tokenizer, encoded_batches

POOL_WINDOWS = 64


def balanced_windows(lengths: list[int], windows: int, capacity: int) -> list[list[int]]:
    """Item numbers per window, by multiway differencing; more windows if one exceeds ``capacity``.

    Each length must be at most ``capacity``.
    """
    windows = max(windows, -(-sum(lengths) // capacity), 1)
    while True:
        # A partial partition lists its filled windows, fullest first; the others are empty.
        heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
        heapq.heapify(heap)
        order = len(heap)
        while len(heap) > 1:
            _, _, a = heapq.heappop(heap)
            _, _, b = heapq.heappop(heap)
            apart = max(0, windows - len(b))  # a's fullest windows that meet empty ones
            merged = a[:apart] + [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[apart:], reversed(b))]
            merged += b[: len(b) - max(0, len(a) - apart)]
            merged.sort(key=lambda w: -w[0])
            smallest = merged[-1][0] if len(merged) == windows else 0
            heapq.heappush(heap, (smallest - merged[0][0], order, merged))
            order += 1
        found = heap[0][2] if heap else []
        if not found or found[0][0] <= capacity:
            return [items for _, items in found]
        windows += max(1, windows // 50)


def fill_windows(lengths: list[int], capacity: int, last: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Cut and pack documents: windows of pieces ``(document, start, length)``, and the pieces left over.

    Unless ``last``, only full windows are returned and the rest is left over.
    """
    total = sum(lengths)
    windows = max(1, -(-total // capacity) if last else total // capacity)
    # Documents beyond the capacity, and then the longest, are cut to fill gaps: a quarter of all tokens at least.
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    filler, held = [], 0
    while order and (lengths[order[0]] > capacity or held < total // 4):
        held += lengths[order[0]]
        filler.append([order[0], 0, lengths[order.pop(0)]])
    whole = sorted(order)
    groups = balanced_windows([lengths[i] for i in whole], windows, capacity)
    packed = [[(whole[i], 0, lengths[whole[i]]) for i in items] for items in groups]
    packed += [[] for _ in range(windows - len(packed))]
    packed.sort(key=lambda w: -sum(p[2] for p in w))
    full, left = [], []
    for window in packed:
        room = capacity - sum(p[2] for p in window)
        while room and filler:
            doc, start, n = filler[-1]
            taken = min(room, n)
            window.append((doc, start, taken))
            room -= taken
            filler[-1] = [doc, start + taken, n - taken]
            if n == taken:
                filler.pop()
        if room and not last:
            left += window
        elif window:
            full.append(window)
    return full, left + [tuple(p) for p in filler]


class _Pool:
    """Documents waiting for a window, as ``(key, start, ids, document tokens)``."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.waiting.append((key, 0, ids, len(ids)))
        self.tokens += len(ids)

    def pack(self, last: bool):
        """Rows of the windows that are done."""
        windows, left = fill_windows([len(d[2]) for d in self.waiting], self.capacity, last)
        for window in windows:
            offset = 0
            for i, start, n in window:
                key, before, ids, tokens = self.waiting[i]
                yield key, before + start, n, zlib.crc32(ids[start : start + n]), tokens, self.sequence, offset
                offset += n
            self.sequence += 1
        self.waiting = [(self.waiting[i][0], self.waiting[i][1] + s, self.waiting[i][2][s : s + n], self.waiting[i][3]) for i, s, n in left]
        self.tokens = sum(len(d[2]) for d in self.waiting)


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1, tokenizer: str | None = None, keep_words: bool = True) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` tokens.

    Each document is its ids followed by ``end_id``; NULL texts count as
    empty.  One row per piece: ``key, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  Every id lies in exactly one piece, and a
    sequence's pieces follow each other from offset 0.  Rows with equal or
    NULL keys are packed as documents of their own; an empty table gives no
    sequence.  Packing takes place where the documents are read, without a
    shuffle, and keeps one pool in memory, whatever the input's size.  Workers
    also keep encoded words for their next task, unless ``keep_words`` is false.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def pack(batches):
        from pyspark import TaskContext

        pool = _Pool(capacity, TaskContext.get().partitionId() << 33)
        names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        types = [None, *[pa.int64()] * 6]

        def table(rows):
            return pa.record_batch([pa.array(c, t or key_type) for c, t in zip(zip(*rows), types)], names=names)

        key_type = None
        for keys, ids, bounds in encoded_batches(batches, path, end_id, key, text, keep_words=keep_words):
            key_type, rows = keys.type, []
            for k, a, b in zip(keys.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                pool.add(k, ids[a:b])
                if pool.tokens >= POOL_WINDOWS * capacity:
                    rows += pool.pack(last=False)
            pool.waiting = [(k, s, part.copy(), n) for k, s, part, n in pool.waiting]  # lets go of the batch's ids
            if rows:
                yield table(rows)
        if pool.waiting:
            yield table(list(pool.pack(last=True)))

    return docs.select(key, text).mapInArrow(pack, schema)
