"""Sorting of byte strings with long common prefixes: shallow by multikey quicksort, deep by blind tries."""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 32


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    different = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (different.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order, and each string's common prefix with the one before it (0 for the first).

    An inner node keeps only the depth at which its strings part and the byte
    each branch takes there.  A new string follows these bytes blindly to some
    leaf; one full comparison with that leaf then gives the depth to branch at.
    """
    root: list = [0]  # a leaf is a list of equal strings' numbers, an inner node a pair (depth, branches)
    for number, s in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, tuple):
            depth, branches = node
            node = branches.get(s[depth] if depth < len(s) else -1) or next(iter(branches.values()))
        other = strings[node[0]]
        shared = common_prefix(s, other)
        if shared == len(s) == len(other):
            node.append(number)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            above, node = (node[1], s[node[0]]), node[1][s[node[0]]]
        turn = s[shared] if shared < len(s) else -1
        if isinstance(node, tuple) and node[0] == shared:
            node[1][turn] = [number]
            continue
        parted = (shared, {other[shared] if shared < len(other) else -1: node, turn: [number]})
        if above:
            above[0][above[1]] = parted
        else:
            root = parted
    order, shared, waiting = [], [], [(root, 0)]
    while waiting:
        node, before = waiting.pop()
        if isinstance(node, tuple):
            depth, branches = node
            turns = sorted(branches)
            waiting += [(branches[t], depth) for t in reversed(turns[1:])] + [(branches[turns[0]], before)]
        else:
            order += node
            shared += [before] + [len(strings[node[0]])] * (len(node) - 1)
    return order, shared


def padded_rows(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings as rows of a zero-padded matrix, and their lengths."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
    return rows, lengths


def shared_lengths(rows: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common prefix of the strings ``a[i]`` and ``b[i]``."""
    found = np.empty(len(a), np.int64)
    for low in range(0, len(a), 50_000):
        part = slice(low, low + 50_000)
        different = rows[a[part]] != rows[b[part]]
        found[part] = np.where(different.any(axis=1), different.argmax(axis=1), rows.shape[1])
    return np.minimum(found, np.minimum(lengths[a], lengths[b]))


def multikey_quicksort(words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Order by group, and within a group by rows of ``words``.

    A part is split in three by one word of its middle row: rows below, equal
    and above.  Equal rows go on with their next word.  All parts are split at
    the same time.
    """
    order = np.argsort(groups, kind="stable")
    edges = np.concatenate(([0], np.flatnonzero(np.diff(groups[order])) + 1, [len(order)]))
    low, high, depth = edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)
    while True:
        unsorted = (high - low > 1) & (depth < words.shape[1])
        low, high, depth = low[unsorted], high[unsorted], depth[unsorted]
        if not len(low):
            return order
        sizes = high - low
        part = np.repeat(np.arange(len(low)), sizes)
        places = np.arange(len(part)) + (low - np.cumsum(sizes) + sizes)[part]
        rows = order[places]
        word, pivot = words[rows, depth[part]], words[order[(low + high) // 2], depth][part]
        side = 3 * part + (word >= pivot) + (word > pivot)
        order[places] = rows[np.argsort(side, kind="stable")]
        counts = np.bincount(side, minlength=3 * len(low)).reshape(-1, 3)
        high = low[:, None] + np.cumsum(counts, axis=1)
        low, high, depth = (high - counts).ravel(), high.ravel(), (depth[:, None] + [0, 1, 0]).ravel()


def deep_shallow_order(strings: list[bytes], rows: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and string, and each string's common prefix with the one before it (-1 across groups).

    The first bytes are sorted by multikey quicksort, a machine word at a time;
    only strings that agree in all of them go into a blind trie.
    """
    words = np.ascontiguousarray(rows[:, :SHALLOW_BYTES]).view(">u8").astype(np.uint64)
    order = multikey_quicksort(words, groups)
    if len(order) < 2:
        return order, np.full(len(order), -1)
    same_group = groups[order[1:]] == groups[order[:-1]]
    alike = same_group & (words[order[1:]] == words[order[:-1]]).all(axis=1)
    edges = np.concatenate(([0], np.flatnonzero(~alike) + 1, [len(order)]))
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if high - low > 1:
            run = order[low:high]
            order[low:high] = run[blind_trie_order([strings[i] for i in run.tolist()])[0]]
    shared = shared_lengths(rows, lengths, order[1:], order[:-1])
    return order, np.concatenate(([-1], np.where(same_group, shared, -1)))
