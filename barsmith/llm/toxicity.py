"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Text is folded first: case, accents, look-alike letters of other scripts and
digits that stand for letters all map to one plain letter, so ``1d10t`` and
``idiot`` match the same entry.  Entries are word beginnings or whole words
with a log-odds weight learned from labelled documents; phrases that occur in
clean documents only are exceptions and don't count.  A document's summed
weight, as such and relative to its length, becomes a probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.logistic import fit_logistic, predict_logistic
from barsmith.session import materialize

# Letters of other scripts that look like a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "һ": "h", "ӏ": "i", "г": "r", "п": "n",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ω": "w",
}
# Digits and signs written for letters; i, l and 1 are one class.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "l": "i"}
STEM_LETTERS = range(4, 9)
EVIDENCE = 13.0  # of three toxic documents and no clean one, where one in ten is toxic


class _Fold(dict):
    """Code point to folded text, worked out when a character is first seen."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()[0]
        base = LOOK_ALIKES.get(base, base)
        base = SUBSTITUTES.get(base, base)
        self[code] = base if base.isalnum() else "" if unicodedata.category(base) in ("Mn", "Cf") else " "
        return self[code]


_FOLD = _Fold()


def folded(text: str | None) -> str:
    """Folded words of a text, each between single spaces or more."""
    return f" {(text or '').translate(_FOLD)} "


def _entries(text: str) -> set[str]:
    """Possible lexicon entries of a folded text: whole words and their beginnings."""
    found = set()
    for word in set(text.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in STEM_LETTERS if n <= len(word))
    return found


def evidence(toxic: int, clean: int, share: float) -> float:
    """Likelihood ratio (G) of an entry's ``toxic`` and ``clean`` documents against the overall share of toxic ones."""
    wanted = ((toxic, (toxic + clean) * share), (clean, (toxic + clean) * (1 - share)))
    return 2 * sum(n * np.log(n / usual) for n, usual in wanted if n)


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    coefficients: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -4.0]))

    def matcher(self):
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        if self.weights:
            automaton.make_automaton()
        return automaton


def _phrases(text: str, start: int) -> tuple[str, str]:
    """The matched word with the word before it, and with the word after it."""
    stop = text.find(" ", start + 1)
    word = text[start + 1 : stop]
    before = text[max(0, start - 60) : start + 1].split()
    after = text[stop : stop + 60].split()
    return f"{before[-1] if before else ''} {word}", f"{word} {after[0] if after else ''}"


def measure(text: str | None, matcher, exceptions: frozenset[str]) -> tuple[float, float]:
    """Log of the summed weight, and log of the weight per hundred words."""
    text = folded(text)
    total = 0.0
    if len(matcher):
        for end, (length, weight) in matcher.iter(text):
            if not exceptions or exceptions.isdisjoint(_phrases(text, end - length + 1)):
                total += weight
    return np.log1p(total), np.log1p(100 * total / max(1, text.count(" ") - 1)) if total else 0.0


def _counted(rows: DataFrame, values, schema: str) -> DataFrame:
    """Sum of a per-document collection of items over ``rows`` (text, toxic)."""

    def per_task(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts.update((item, toxic) for item in values(text))
        yield pd.DataFrame([(item, toxic, n) for (item, toxic), n in counts.items()], columns=["item", "toxic", "n"])

    return rows.mapInPandas(per_task, f"item {schema}, toxic int, n long").groupBy("item", "toxic").agg(F.sum("n").alias("n"))


def labelled_rows(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int) -> DataFrame:
    """``(text, <label>)`` of at most ``limit`` labelled documents, each text once.

    Labels are picked by a hash of their key, so the choice doesn't depend on
    their order; the picked keys are few enough to send to every task.  Of
    different labels for one key or text, the highest counts.
    """
    present = labels.join(docs.select(key), key, "left_semi")
    picked = present.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("picked_key")).agg(F.max(label).cast("int").alias("picked_label"))
    picked = picked.orderBy(F.xxhash64("picked_key"), "picked_key").limit(limit)
    rows = docs.select(F.col(key).alias("picked_key"), F.col(text).alias("text")).where("text IS NOT NULL")
    return rows.join(F.broadcast(picked), "picked_key").groupBy("text").agg(F.max("picked_label").alias(label))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", training_rows: int = 20_000) -> ToxicityModel:
    """Learn entries, exceptions and the score's scale from labelled documents.

    At most ``training_rows`` labelled documents are read for it (a bound on
    training time and on what the driver gathers).  Any word can become an
    entry, however short or rare, if it occurs far more often in toxic documents than in
    clean ones, and in so many that chance doesn't explain it.
    Without toxic or without clean examples the lexicon is empty and every
    score is low.
    """
    rows = materialize(labelled_rows(docs, labels, key, text, label, training_rows).withColumnRenamed(label, "toxic"), "toxicity")
    totals = dict(rows.groupBy("toxic").count().collect())
    bad, clean = totals.get(1, 0), totals.get(0, 0)
    if not bad or not clean:
        return ToxicityModel()
    share = bad / (bad + clean)
    support = max(3, int(np.ceil(EVIDENCE / 2 / -np.log(share))))  # fewer documents can't be evidence enough
    frequent = _counted(rows.where("toxic = 1"), lambda t: _entries(folded(t)), "string").where(F.col("n") >= support)
    hits = {item: n for item, _, n in frequent.collect()}  # at most the rows' words over their support
    known = ahocorasick.Automaton()
    for entry in hits:
        known.add_word(entry, entry)
    if not hits:
        return ToxicityModel()
    known.make_automaton()
    in_clean = {item: n for item, _, n in _counted(rows.where("toxic = 0"), lambda t: {e for _, e in known.iter(folded(t))}, "string").collect()}
    odds = {e: float(np.log((n + 0.5) / (bad + 1)) - np.log((in_clean.get(e, 0) + 0.5) / (clean + 1))) for e, n in hits.items() if evidence(n, in_clean.get(e, 0), share) >= EVIDENCE}
    model = ToxicityModel(_shortest_cover(odds, hits))
    matcher = model.matcher()

    def phrases(t):
        t = folded(t)
        return {p for end, (length, _) in matcher.iter(t) for p in _phrases(t, end - length + 1)} if len(matcher) else set()

    uses = _counted(rows, phrases, "string").groupBy("item").pivot("toxic", [0, 1]).sum("n")
    safe = uses.where(f"`0` >= {max(3, clean // 2000)} AND `1` IS NULL").select("item").collect()
    model.exceptions = frozenset(r.item for r in safe)
    exceptions = model.exceptions

    def features(batches):
        for batch in batches:
            values = [measure(t, matcher, exceptions) for t in batch["text"]]
            yield pd.DataFrame({"total": [v[0] for v in values], "rate": [v[1] for v in values], "toxic": batch["toxic"]})

    sample = rows.mapInPandas(features, "total double, rate double, toxic int").toPandas()
    model.coefficients = fit_logistic(sample[["total", "rate"]].to_numpy(), sample["toxic"].to_numpy(), penalty=0.1)
    return model


def _shortest_cover(odds: dict[str, float], hits: dict[str, int], least: float = 3.0) -> dict[str, float]:
    """Telling entries, none the beginning of another: stems stand for their inflected forms."""
    chosen: dict[str, float] = {}
    telling = sorted((e for e in odds if odds[e] >= least), key=lambda e: (len(e), e))
    longer: dict[str, list[str]] = {}
    for e in telling:
        longer.setdefault(e[:-1], []).append(e)
    for e in telling:
        if any(e[:n] in chosen for n in range(5, len(e) + 1)):
            continue
        while same := [x for x in longer.get(e, []) if hits[x] >= 0.95 * hits[e]]:
            e = same[0]
        chosen[e] = odds[e]
    return chosen


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Score from 0 to 1 of each document's whole text, as a column of ``docs``.

    NULL and empty texts have no match and score low.
    """
    entries = docs.sparkSession.sparkContext.broadcast(model)  # at most the lexicon learned from a bounded sample

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        learned = entries.value
        matcher = learned.matcher()
        values = np.array([measure(t, matcher, learned.exceptions) for t in texts]).reshape(-1, 2)
        return pd.Series(predict_logistic(values, learned.coefficients))

    return score(docs[text])
