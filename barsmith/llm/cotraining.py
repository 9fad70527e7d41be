"""Document quality by co-training two classifiers on separate views.

One view is what the text says: frequencies of letter pairs and how much its
words repeat.  The other is what is known about the page without reading it: source,
language, length and layout.  Starting from labelled documents, each
classifier labels documents it is sure of for the other one, over several
rounds.  Both are then calibrated on labelled documents kept aside, and a last
small model combines them.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.logistic import fit_logistic, predict_logistic
from barsmith.session import materialize

PAIRS = 256
NAMES = 32


def content_view(text: str | None) -> np.ndarray:
    """Root frequencies of hashed byte pairs, their concentration, and the share of different words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    pairs = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(2654435761) >> np.uint32(24)
    share = np.bincount(pairs, minlength=PAIRS) / max(1, len(pairs))
    words = (text or "").split()
    return np.concatenate((np.sqrt(share) * 4, [(share**2).sum() * 10, len(set(words)) / max(1, len(words)), len(words) > 0])).astype(np.float32)


def page_view(source: str | None, lang: str | None, n_chars: float, n_lines: float) -> np.ndarray:
    """Hashed source and language, length, number of lines and mean line length."""
    view = np.zeros(NAMES + 3, np.float32)
    for name in (f"source {source}", f"lang {lang}"):
        view[zlib.crc32(name.encode("utf-8", "surrogatepass")) % NAMES] = 1
    view[NAMES:] = np.log1p(n_chars) / 4, np.log1p(n_lines), np.log1p(n_chars / (1 + n_lines)) / 4
    return view


@dataclass
class QualityModel:
    views: list[np.ndarray]
    scales: list[np.ndarray]  # calibration of each view
    combined: np.ndarray

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        return predict_logistic(self._odds(views), self.combined)

    def _odds(self, views: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([_log_odds(predict_logistic(_log_odds(predict_logistic(x, beta))[:, None], scale)) for x, beta, scale in zip(views, self.views, self.scales)])


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _metadata(docs: DataFrame, text: str, source: str, lang: str) -> list[Column]:
    content = F.coalesce(docs[text], F.lit(""))
    return [docs[text], docs[source].cast("string"), docs[lang].cast("string"), F.length(content).cast("double"), (F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit("")))).cast("double")]


def _views(text, source, lang, n_chars, n_lines) -> list[np.ndarray]:
    content = [content_view(t) for t in text]
    page = [page_view(*row) for row in zip(source, lang, n_chars, n_lines)]
    return [np.array(content).reshape(len(content), PAIRS + 3), np.array(page).reshape(len(page), NAMES + 3)]


def cotrained(views: list[np.ndarray], labels: np.ndarray, surest, rounds: int) -> list[np.ndarray]:
    """Coefficients of both views, learned from labelled rows and from what the views tell each other.

    ``surest(models)`` gives, for each view, the own features and the labels of
    documents that the other view is surest of.  These count less than real labels.
    """
    known = [[(x, labels, np.ones(len(labels)))] for x in views]
    for _ in range(rounds):
        models = [fit_logistic(*map(np.concatenate, zip(*parts))) for parts in known]
        for parts, (features, told) in zip(known, surest(models)):
            parts.append((features, told, np.full(len(told), 0.3)))
    return [fit_logistic(*map(np.concatenate, zip(*parts))) for parts in known]


def _split(packed: pd.Series) -> list[np.ndarray]:
    features = np.frombuffer(b"".join(packed), np.float16).reshape(len(packed), PAIRS + NAMES + 6).astype(np.float32)
    return [features[:, : PAIRS + 3], features[:, PAIRS + 3 :]]


class _Pool:
    """All documents without a label, as features, from which each view picks those it is surest of."""

    def __init__(self, measured: DataFrame, each_round: int, sure: float):
        self.rows, self.each_round, self.sure = measured, each_round, sure
        self.taken: list[list[int]] = [[], []]  # by the view that learned them

    def _candidates(self, models: list[np.ndarray]) -> DataFrame:
        """``(learner, label, certainty, row)``: of each task, the surest documents of either class for each view."""
        limit, sure, taken = self.each_round, self.sure, [np.array(t, np.int64) for t in self.taken]

        def score(batches):
            types = {"learner": "int32", "label": "int32", "certainty": "float64", "row": "int64"}
            best = pd.DataFrame({c: pd.Series(dtype=t) for c, t in types.items()})
            for batch in batches:
                found = [best]
                for learner, (x, beta) in enumerate(reversed([*zip(_split(batch["view"]), models)])):
                    chance, fresh = predict_logistic(x, beta), ~np.isin(batch["row"], taken[learner])
                    for label, certainty in ((0, 1 - chance), (1, chance)):
                        chosen = fresh & (certainty >= sure)
                        # Rounded, so that copies of one text don't crowd out all others.
                        found.append(pd.DataFrame({"learner": learner, "label": label, "certainty": certainty[chosen].round(2), "row": batch["row"][chosen]}))
                best = pd.concat(found).sort_values(["certainty", "row"], ascending=False).groupby(["learner", "label"]).head(limit)
            yield best

        return materialize(self.rows.mapInPandas(score, "learner int, label int, certainty double, row long"), "surest")

    def surest(self, models: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        candidates = self._candidates(models)
        best = [candidates.where((F.col("learner") == i) & (F.col("label") == j)).orderBy(F.desc("certainty"), F.desc("row")).limit(self.each_round) for i in (0, 1) for j in (0, 1)]
        picked = reduce(DataFrame.union, best).select("learner", "label", "row").distinct()
        # Four times ``each_round`` rows at most.
        found = self.rows.join(F.broadcast(picked), "row").dropDuplicates(["learner", "row"]).toPandas().sort_values(["row", "learner"])
        told = []
        for learner in (0, 1):
            own = found[found["learner"] == learner]
            self.taken[learner] += own["row"].tolist()
            told.append((_split(own["view"])[learner], own["label"].to_numpy()))
        return told


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang", label: str = "quality",
    training_rows: int = 12_000, rounds: int = 4, each_round: int = 1000, sure: float = 0.97,
) -> QualityModel:
    """Learn from labelled documents, and from all others by what the two views tell each other.

    At most ``training_rows`` labelled documents are used, picked by a hash of
    their key.  In every round, both views score all unlabelled documents, and each
    learns the ``each_round`` documents of either class that the other is surest
    of.  A quarter of the labelled rows calibrates.  Without labels every score
    is one half.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("picked_key")).agg(F.max(label).cast("int").alias("picked_label"))
    picked = picked.join(docs.select(F.col(key).alias("picked_key")), "picked_key", "left_semi").orderBy(F.xxhash64("picked_key"), "picked_key").limit(training_rows)
    text_, source_, lang_, n_chars, n_lines = _metadata(docs, text, source, lang)
    rows = docs.select(docs[key].alias("picked_key"), text_.alias("text"), source_.alias("source"), lang_.alias("lang"), n_chars.alias("n_chars"), n_lines.alias("n_lines"))
    rows = rows.join(F.broadcast(picked), "picked_key", "left")  # ``training_rows`` keys at most
    rows = rows.withColumn("row", F.xxhash64("picked_key", "text")).withColumn("picked_key", F.col("picked_key").cast("string"))

    def measured(batches):
        for batch in batches:
            features = np.hstack(_views(batch["text"], batch["source"], batch["lang"], batch["n_chars"], batch["n_lines"])).astype(np.float16)
            yield pd.DataFrame({"row": batch["row"], "key": batch["picked_key"], "label": batch["picked_label"].astype("Int32"), "view": [x.tobytes() for x in features]})

    features = materialize(rows.mapInPandas(measured, "row long, key string, label int, view binary"), "quality")
    sample = features.where("label IS NOT NULL").toPandas().sort_values(["key", "view"], kind="stable")
    known, views = sample["label"].to_numpy(np.int64), _split(sample["view"])
    if not len(known):
        return QualityModel([np.zeros(v.shape[1] + 1) for v in views], [np.array([1.0, 0.0])] * 2, np.zeros(3))
    aside = np.array([zlib.crc32(k.encode()) // 7 % 4 == 0 for k in sample["key"]])
    if len(np.unique(known[aside])) < 2 or aside.all():
        aside[:] = True
    taught = ~aside if not aside.all() else aside
    pool = _Pool(features.where("label IS NULL").select("row", "view"), each_round, sure)
    model = QualityModel(cotrained([v[taught] for v in views], known[taught], pool.surest, rounds), [], np.zeros(3))
    checked = [v[aside] for v in views]
    model.scales = [fit_logistic(_log_odds(predict_logistic(x, beta))[:, None], known[aside]) for x, beta in zip(checked, model.views)]
    model.combined = fit_logistic(model._odds(checked), known[aside])
    return model


def quality(docs: DataFrame, model: QualityModel, text: str = "text", source: str = "source", lang: str = "lang") -> Column:
    """Chance from 0 to 1 that a document is a good one, from its whole text and its metadata.

    NULL texts count as empty, and unknown sources and languages as such.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred coefficients

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series, n_lines: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(_views(text, source, lang, n_chars, n_lines)))

    return score(*_metadata(docs, text, source, lang))
