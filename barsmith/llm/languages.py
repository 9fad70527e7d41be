"""Language identification that allows for several languages in one document.

Letter trigrams are counted per language.  A document is cut into short
segments, each with a likelihood under every language; expectation
maximisation estimates the shares in which the languages are mixed.  The
set of languages grows from the largest share on for as long as the likelihood
gains more than a penalty for each language added.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SEGMENT = 24
UNKNOWN = "und"
# ASCII letters stay, and so do the bytes of all other characters; the rest becomes a space.
LETTER_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def trigram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each trigram of padded texts (0 for white space), and the texts' bounds in segments."""
    padded = [t + b" " * (SEGMENT - len(t) % SEGMENT) for t in texts]
    bounds = np.concatenate(([0], np.cumsum([len(t) // SEGMENT for t in padded], dtype=np.int64)))
    data = np.frombuffer(b"".join(padded) + b"  ", np.uint8).astype(np.uint32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    bucket = (code * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)
    return np.where((data[:-2] == 32) & (data[1:-1] == 32), 0, np.maximum(bucket, 1)), bounds


def _letters(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(LETTER_BYTES)


def _groups(texts, most_bytes: int = 1 << 20):
    """Consecutive texts of about ``most_bytes`` in all, as ``(first, bytes of each)``."""
    first, group, held = 0, [], 0
    for i, text in enumerate(texts):
        group.append(_letters(text))
        held += len(group[-1])
        if held >= most_bytes:
            yield first, group
            first, group, held = i + 1, [], 0
    if group:
        yield first, group


@dataclass
class LanguageModel:
    names: list[str]
    chances: np.ndarray  # log likelihood per bucket and language; zero for white space


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Trigram likelihoods of every language, from all documents that name theirs.

    Counts are added up in the tasks; what reaches the driver is bounded by the
    number of languages times the number of buckets.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                counts = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, group in _groups(rows["text"]):
                    counts += np.bincount(trigram_buckets(group)[0], minlength=BUCKETS)
        for name, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": counts[at]})

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counted = rows.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["lang"].unique())
    counts = np.zeros((BUCKETS, len(names)))
    counts[counted["bucket"], counted["lang"].map({n: i for i, n in enumerate(names)}).astype(int)] = counted["n"]
    counts[0] = 0
    chances = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * BUCKETS))
    chances[0] = 0
    return LanguageModel(names, chances.astype(np.float32))


def _mixture(likely: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per document, and the log likelihood, by expectation maximisation."""
    lengths = np.diff(bounds)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likely * np.repeat(shares, lengths, axis=0)
        total = joint.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(joint / total, bounds[:-1], axis=0) / lengths[:, None]
    total = (likely * np.repeat(shares, lengths, axis=0)).sum(axis=1) + 1e-30
    return shares, np.add.reduceat(np.log(total), bounds[:-1])


def language_shares(texts: list[bytes], model: LanguageModel, rounds: int = 8, penalty: float = 2.0) -> np.ndarray:
    """Share of each language in each text, zero for languages not chosen."""
    buckets, bounds = trigram_buckets(texts)
    # Neighbouring trigrams overlap, so a segment counts as a third of them.
    scores = np.stack([model.chances[:, i][buckets].reshape(-1, SEGMENT).sum(axis=1) for i in range(len(model.names))], axis=1) / 3
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))
    shares, _ = _mixture(likely, bounds, np.ones((len(texts), len(model.names))), rounds)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, value = _mixture(likely, bounds, (rank < 1).astype(float), 1)
    growing = np.ones(len(texts), bool)
    for size in range(2, len(model.names) + 1):
        mixed, reached = _mixture(likely, bounds, (rank < size).astype(float), rounds)
        growing &= reached - penalty * np.log(np.diff(bounds) + 1) > value
        if not growing.any():
            break
        best[growing] = mixed[growing]
        value = np.where(growing, reached - penalty * np.log(np.diff(bounds) + 1), value)
    return best


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Main language of each whole text and its share, as a struct of ``lang`` and ``share``.

    A text without a letter, NULL included, is ``und`` with a share of zero;
    so is every text if the model knows no language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # languages times buckets

    @F.pandas_udf("lang string, share double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        learned = sent.value
        names, shares = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if learned.names:
            for first, group in _groups(texts):
                found = language_shares(group, learned)
                names[first : first + len(group)] = np.array(learned.names, object)[found.argmax(axis=1)]
                shares[first : first + len(group)] = found.max(axis=1)
            blank = np.array([t is None or not any(map(str.isalpha, t)) for t in texts], bool)
            names[blank], shares[blank] = UNKNOWN, 0.0
        return pd.DataFrame({"lang": names, "share": np.clip(shares, 0, 1)})

    return predict(docs[text])
