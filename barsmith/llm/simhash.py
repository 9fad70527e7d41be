"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Links are searched with the generalised pigeonhole principle: the 64 bits are
split into partitions with thresholds ``t`` such that the sum of ``t + 1``
equals ``distance + 1``.  Two fingerprints within ``distance`` bits then
differ in at most ``t`` bits of at least one partition, so probing that
partition's values within ``t`` flips finds every pair.  Correlated bits share
a partition, and thresholds are allotted by dynamic programming on the
expected number of candidates.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; one without words
    (NULL and empty included) has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), stops.tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for block in range(0, n, 65536):  # a bounded unpacked matrix, whatever the text's length
        ones += np.unpackbits(hashes[block : block + 65536].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def simhash(text: str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column, as a signed long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64))

    return prints(text)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all fingerprints (64 x 64)."""

    def per_task(batches):
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
        i, j = np.nonzero(both)
        yield pd.DataFrame({"i": i, "j": j, "n": both[i, j].astype(np.int64)})

    table = prints.select("fingerprint").mapInPandas(per_task, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    counts = np.zeros((BITS, BITS))
    for i, j, n in table.collect():  # 4,096 rows at most
        counts[i, j] = n
    return counts


def _grouped_bits(counts: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of near-equal size, correlated bits together."""
    share = np.diag(counts) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(counts / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = (BITS * (part + 1)) // parts - (BITS * part) // parts
        group = [min(left)]
        left.discard(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(nearest)
            left.discard(nearest)
        groups.append(group)
    return groups


def _work(bits: list[int], share: np.ndarray, n: int, distance: int) -> list[float]:
    """Rows to handle in one partition for thresholds -1 (unused), 0, 1, ... ``distance``.

    Probes plus expected candidates: the distance of two fingerprints within
    the partition is a sum of independent bits that differ at their own rates.
    """
    chance = np.zeros(distance + 1)
    chance[0] = 1.0
    for b in bits:
        differs = 2 * share[b] * (1 - share[b])
        chance = chance * (1 - differs) + np.concatenate(([0.0], chance[:-1])) * differs
    probes = np.cumsum([comb(len(bits), t) for t in range(distance + 1)])
    return [0.0, *(n * probes + n * n / 2 * np.cumsum(chance))]


def plan_probes(counts: np.ndarray, n: int, distance: int) -> list[tuple[int, int]]:
    """Partitions as ``(mask, threshold)``, the cheapest allotment over 1 to ``distance + 1`` partitions."""
    best, chosen = float("inf"), []
    share = np.diag(counts) / max(n, 1)
    for parts in range(1, distance + 2):
        groups = _grouped_bits(counts, n, parts)
        # cost[s]: least work of the groups so far whose thresholds plus one sum to s
        cost, picks = {0: 0.0}, {0: []}
        for bits in groups:
            work, grown, taken = _work(bits, share, n, distance), {}, {}
            for spent, so_far in cost.items():
                for share_of in range(distance + 2 - spent):
                    total = so_far + work[share_of]
                    if total < grown.get(spent + share_of, float("inf")):
                        grown[spent + share_of] = total
                        taken[spent + share_of] = [*picks[spent], share_of - 1]
            cost, picks = grown, taken
        if cost[distance + 1] < best:
            best = cost[distance + 1]
            chosen = [(sum(1 << b for b in bits), t) for bits, t in zip(groups, picks[distance + 1]) if t >= 0]
    return chosen


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints within ``distance`` bits, each pair at least once.

    ``prints`` holds every fingerprint once.  A fingerprint has a bounded
    number of neighbours within the distance, so links grow with the number of
    different fingerprints, not with the copies of a document.
    """
    plan = plan_probes(bit_counts(prints), prints.count(), distance)
    exact, flips = [], []
    for part, (mask, threshold) in enumerate(plan):
        exact.append(f"struct({part} AS part, {_signed(mask)}L AS mask)")
        bits = [b for b in range(BITS) if mask >> b & 1]
        for size in range(threshold + 1):
            flips += [f"struct({part} AS part, {_signed(mask)}L AS mask, {_signed(sum(1 << b for b in c))}L AS flip)" for c in combinations(bits, size)]
    index = prints.selectExpr("fingerprint AS b", f"inline(array({', '.join(exact)}))").selectExpr("b", "part", "b & mask AS value")
    probes = prints.selectExpr("fingerprint AS a", f"inline(array({', '.join(flips)}))").selectExpr("a", "part", "(a & mask) ^ flip AS value")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(index, (probes.part == index.part) & (probes.value == index.value) & near).select("a", "b")


def grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` (key, fingerprint) with the smallest key of each row's group as ``component``."""
    different = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("lowest")), "fingerprints")
    roots = connected_components(linked_fingerprints(different, distance))
    joined = different.join(roots, different.fingerprint == roots.node, "left")
    joined = joined.select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    lowest = joined.groupBy("root").agg(F.min("lowest").alias("component"))
    return prints.join(joined.join(lowest, "root").select("fingerprint", "component"), "fingerprint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by ``distance`` bits or fewer.

    Returns ``key, fingerprint, component``: one row per input row, with the
    fingerprint as a signed long and the smallest key reachable over links
    (its own included).  Equal texts share a fingerprint and thus a component;
    texts without words share the fingerprint zero.  Rows with a NULL key keep
    their component but never name one, unless all its keys are NULL.  An
    empty table gives an empty result; other columns are not read.
    """
    prints = docs.select(F.col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint"))
    found = grouped(materialize(prints, "fingerprints"), distance)
    return found.select(F.col("key").alias(key), "fingerprint", "component")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest key.

    Of rows that share this key and text, one stays; a NULL key comes last.
    Only keys and fingerprints are written in between, not the texts.
    """
    mark = F.xxhash64(key, text)
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), mark.alias("mark"))
    prints = materialize(docs.select(order.alias("key"), simhash(text, shingle_words).alias("fingerprint")), "fingerprints")
    rows = grouped(prints, distance).groupBy("key", "component").agg(F.count("*").alias("copies"))
    rows = materialize(rows.where("key != component OR copies > 1").selectExpr("key.key AS named", "key.mark AS mark", "key = component AS stays"), "fingerprints")
    same = (mark == rows.mark) & docs[key].eqNullSafe(rows.named)
    repeated = docs.join(rows.where("stays"), same, "left_semi").dropDuplicates([key, text])
    return docs.join(rows, same, "left_anti").union(repeated)
