"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm import cotraining, decontamination, languages, packing, repeats, simhash, suffixes, syncmers, token_files, toxicity, warc
from barsmith.llm.components import connected_components
from barsmith.session import new_run_folder

ODD = [None, "", " ", "one", "ÀÉ ß 漢字 😀", "a\x00b", "word " * 3000]


def made_up_texts(n: int, seed: int = 5) -> list[str | None]:
    """Invented words with copies, near copies, shared passages and odd texts among them."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdefgé") for _ in range(pick.randint(2, 7))) for _ in range(400)]
    shared = " ".join(pick.choice(words) for _ in range(90))
    texts: list[str | None] = list(ODD)
    while len(texts) < n:
        text = " ".join(pick.choice(words) for _ in range(pick.randint(1, 250)))
        kind = pick.random()
        if kind < 0.2:
            text = pick.choice(texts)
        elif kind < 0.4:
            text = f"{text} {shared} {text[:50]}"
        texts.append(text)
    return texts


def documents(spark, texts, **more):
    """Rows with a repeated and a NULL key, and columns whose names results also use."""
    keys = [None, *range(len(texts) - 2), 3]
    schema = "doc_id long, text string, fingerprint int, spans string, `key` int, n int" + "".join(f", {c} string" for c in more)
    return spark.createDataFrame([(k, t, 1, "x", 2, 0, *more.values()) for k, t in zip(keys, texts)], schema)


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(160)


def test_archives_round_trip(spark, texts):
    pages = documents(spark, texts).withColumnRenamed("doc_id", "page_id").withColumn("url", F.lit("http://a/ b\r\n"))
    paths = warc.write_archives(pages, new_run_folder(spark, "archives"), html="text")
    read = warc.read_archives(spark, paths, "page_id", pages.schema["page_id"].dataType).toPandas()
    payloads = [(t or "").encode() for t in texts]
    assert sorted(zip(read["payload_bytes"], read["payload_digest"])) == sorted((len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for p in payloads)
    responses = read[read["record_type"] == "response"]
    assert sorted(map(bytes, responses["payload"])) == sorted(set(payloads))
    assert set(read["url"]) == {"http://a/%20b%0D%0A"}
    first = dict(zip(responses["payload_digest"], responses["page_id"]))
    revisits = read[read["record_type"] == "revisit"]
    assert all(first[d] == r for d, r in zip(revisits["payload_digest"], revisits["refers_to"]))
    assert warc.write_archives(pages.limit(0), new_run_folder(spark, "archives"), html="text") == []


def test_token_files_round_trip(spark, texts):
    # Made up for the test: texts that spell the tokenizer's own marks.
    texts = [*texts, "End of it <|endoftext|> next", "<|startoftext|><|endoftext|>", "<|ENDOFTEXT|> only looks like one", "last"]
    docs = documents(spark, texts)
    shards = token_files.write_token_files(docs, new_run_folder(spark, "tokens"))
    read = token_files.read_token_files(spark, shards, "doc_id", docs.schema["doc_id"].dataType).toPandas().sort_values("start")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert sorted(map(tuple, read["ids"])) == sorted(map(tuple, ids))
    assert read["doc_id"].dropna().is_monotonic_increasing
    assert (read["start"] == read["n_tokens"].cumsum() - read["n_tokens"]).all()
    assert all(zlib.crc32(np.array(i, "<u4")) == c for i, c in zip(read["ids"], read["ids_crc32"]))
    assert token_files.read_document(shards[0][0], 2).tolist() == list(read["ids"].iloc[2])
    assert token_files.write_token_files(docs.limit(0), new_run_folder(spark, "tokens")) == []


def test_packing_keeps_every_token_once(spark, texts):
    packed = packing.pack_documents(documents(spark, texts), capacity=256).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 256
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    unique = packed[packed["doc_id"].notna() & (packed["doc_id"] != 3)].sort_values(["doc_id", "start"])
    assert (unique.groupby("doc_id")["length"].cumsum() - unique["length"] == unique["start"]).all()
    assert (unique.groupby("doc_id")["length"].sum() == unique.groupby("doc_id")["doc_tokens"].first()).all()
    assert packing.pack_documents(documents(spark, texts).limit(0)).count() == 0


def test_differencing_balances_and_adds_windows():
    windows = packing.balanced_windows([8, 7, 6, 5, 4], 2, 16)
    assert sorted(sum([8, 7, 6, 5, 4][i] for i in w) for w in windows) == [14, 16]
    assert len(packing.balanced_windows([9, 9, 9], 2, 16)) == 3


def test_near_duplicates_match_brute_force(spark, texts):
    found = simhash.near_duplicates(documents(spark, texts), distance=12).toPandas()
    prints = found["fingerprint"].to_numpy().view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 12
    for _ in range(len(near)):
        wider = (near.astype(int) @ near.astype(int)) > 0
        if (wider == near).all():
            break
        near = wider
    keys = found["doc_id"].astype(float).fillna(np.inf).to_numpy()
    want = np.where(near, keys[None, :], np.inf).min(axis=1)
    assert (found["component"].astype(float).fillna(np.inf).to_numpy() == want).all()
    kept = simhash.one_per_group(documents(spark, texts), distance=12)
    assert kept.count() == len(np.unique(near, axis=0)) and kept.columns == documents(spark, texts).columns


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0


def test_probe_plan_meets_the_pigeonhole_sum():
    for n in (10, 10**5, 10**9):
        plan = simhash.plan_probes(np.full((64, 64), n / 4) + np.eye(64) * n / 4, n, 3)
        assert sum(t + 1 for _, t in plan) == 4


def covered(texts: list[bytes], length: int) -> list[np.ndarray]:
    places: dict[bytes, list] = {}
    for i, t in enumerate(texts):
        for k in range(len(t) - length + 1):
            places.setdefault(t[k : k + length], []).append((i, k))
    marks = [np.zeros(len(t), bool) for t in texts]
    for found in places.values():
        for i, k in found if len(found) > 1 else ():
            marks[i][k : k + length] = True
    return marks


def test_repeats_match_brute_force(spark, texts):
    docs = documents(spark, [*texts[:80], "ab" * 90])
    found = repeats.removals(docs.withColumn("doc_id", F.col("text")), length=60).toPandas()
    data = [(t or "").encode() for t in found["doc_id"]]
    want = {t: np.frombuffer(t, np.uint8)[~marks].tobytes() for t, marks in zip(data, covered(data, 60))}
    for text, n, digest in zip(data, found["n_removed"], found["kept_sha256"]):
        assert n == len(text) - len(want[text]) and digest == hashlib.sha256(want[text]).hexdigest()
    marked = repeats.with_repeats(docs, length=60)
    for cleaned in (repeats.without_repeats(docs, length=60), marked.withColumn("text", repeats.text_without_repeats("text", "repeats")).drop("repeats")):
        assert cleaned.columns == docs.columns
        kept = sorted(t for (t,) in cleaned.select("text").collect() if t is not None)
        assert kept == sorted(want[t.encode()].decode("utf-8", "ignore") for (t,) in docs.select("text").collect() if t is not None)
    assert repeats.with_repeats(documents(spark, texts).limit(0)).count() == 0
    assert repeats.removals(documents(spark, texts).limit(0)).count() == 0


def covered_by_words(texts: list[bytes], length: int, words: int) -> list[np.ndarray]:
    """Marks of all strings that occur twice and have ``length`` bytes or more than ``words`` words."""
    places = sorted((t[k : k + 500], i, k) for i, t in enumerate(texts) for k in range(len(t)))
    shared = [0, *(suffixes.common_prefix(a[0], b[0]) for a, b in zip(places, places[1:])), 0]
    marks = [np.zeros(len(t), bool) for t in texts]
    for (string, i, k), *both in zip(places, shared, shared[1:]):
        n = max(both)
        if n >= length or len(string[:n].split()) > words:
            marks[i][k : k + n] = True
    return marks


@pytest.mark.parametrize("length, words, block", [(400, 50, 1 << 21), (400, 12, 300), (90, 12, 1 << 21)])
def test_repeats_of_many_words_match_brute_force(spark, texts, monkeypatch, length, words, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    some = [t for t in texts[:90] if t is None or len(t) < 5000]
    some += ["a b\t" * 40, f"x {some[-1][:130]}", f"{some[-1][:130]}y", some[-2][60:200]]
    data = [t.encode() for t in some if t is not None]
    want = [np.frombuffer(t, np.uint8)[~marks].tobytes().decode("utf-8", "ignore") for t, marks in zip(data, covered_by_words(data, length, words))]
    kept = repeats.without_repeats(documents(spark, some), length=length, words=words).select("text").collect()
    assert sorted(t for (t,) in kept if t is not None) == sorted(want)


def test_pipeline_cuts_short_passages_of_over_50_words(spark):
    """Made-up texts that share 60 or 40 short words, below 400 bytes."""
    pick = random.Random(11)
    own = [" ".join(f"{pick.randrange(10**6)}" for _ in range(80)) for _ in range(4)]
    long, short = (" ".join(f"{pick.randrange(100, 1000)}" for _ in range(n)) for n in (60, 40))
    texts = [f"{own[0]}\n{long}\n{own[1]}", f"{own[2]}\n{long}\n{own[3]}", f"{own[0][:200]}\n{short}", f"{own[2][:200]}\n{short}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = dict(corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())
    assert kept == {0: f"{own[0]}{own[1]}", 1: f"{own[2]}{own[3]}", 2: texts[2], 3: texts[3]}


def test_deep_shallow_sorting():
    """Made-up strings with long common prefixes, in groups of one to many."""
    pick = random.Random(7)
    strings = [pick.choice([b"", b"a" * 40, b"ab" * 20]) + bytes(pick.choice(b"ab\0") for _ in range(pick.randint(0, 9))) for _ in range(500)]
    groups = np.array([min(pick.randrange(60), 20) for _ in strings])
    order, shared = suffixes.deep_shallow_order(strings, *suffixes.padded_rows(strings, 64), groups)
    pairs = [(groups[i], strings[i]) for i in order]
    assert [(g, s.ljust(64, b"\0")) for g, s in pairs] == sorted((g, s.ljust(64, b"\0")) for g, s in zip(groups, strings))
    for (g, s), (h, t), n in zip(pairs, pairs[1:], shared[1:]):
        assert n == (suffixes.common_prefix(s, t) if g == h else -1)


def test_blind_trie_sorts():
    pick = random.Random(2)
    strings = [bytes(pick.choice(b"ab\0") for _ in range(pick.randint(0, 9))) for _ in range(60)]
    order, shared = suffixes.blind_trie_order(strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert shared[1:] == [suffixes.common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]


@pytest.mark.parametrize("block_words", [10**6, 40])
def test_benchmark_windows_match_brute_force(spark, texts, block_words):
    items = [(1, " ".join((texts[20] or "x").split()[:30])), (2, "one"), (2, texts[25]), (None, None), (4, "; ,")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs, passages = decontamination.benchmark_passages(documents(spark, texts), benchmark, block_words=block_words)
    for text, found in docs.select("text", passages.alias("p")).collect():
        words, hit, names = decontamination.words_of(text), set(), set()
        for name, item in items:
            item = decontamination.words_of(item)
            n = min(13, len(item))
            for window in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ():
                for k in range(len(words) - n + 1):
                    if tuple(words[k : k + n]) == window:
                        hit.update(range(k, k + n))
                        names.add(str(name))
        assert found["n_words"] == len(words) and found["items"] == sorted(names)
        assert {i for a, b in zip(found["spans"][::2], found["spans"][1::2]) for i in range(a, b)} == hit


def test_toxicity_learns_and_folds(spark):
    """The insult is a made-up word."""
    texts = [f"{t or ''} {'grumfol' if i % 4 == 0 else 'fine'} here" for i, t in enumerate(made_up_texts(240))]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i - 1, int(i % 4 == 0)) for i in range(1, 239)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = spark.createDataFrame([("you GRUMF0L",), ("gruмfоl",), ("all is fine",), (None,), ("",)], "text string")
    scores = [r[0] for r in new.select(toxicity.toxicity(new, model)).collect()]
    assert min(scores[:2]) > 0.7 > 0.3 > max(scores[2:])
    assert toxicity.fit_toxicity(docs, labels.limit(0)).weights == {}


def test_toxicity_learns_short_and_rare_words_and_exceptions(spark):
    """Made-up insults: a frequent one, a short and a rare one, and a phrase in which the first is harmless."""
    texts = []
    for i, t in enumerate(made_up_texts(1200, seed=9)):
        insult = ("xq" if i % 80 == 0 else "grumfol") if i % 4 == 0 else "garden grumfol" if i % 64 == 1 else "fine"
        texts.append(f"{t or ''} {insult} {i}")
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i - 1, int(i % 4 == 0)) for i in range(1, 1198)] + [(5, None), (10**6, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert " xq " in model.weights and "garden grumfoi" in model.exceptions
    new = spark.createDataFrame([("you grumfol there",), ("so xq again",), ("in the garden grumfol grows",), ("a xqa tree",)], "text string")
    scores = [r[0] for r in new.select(toxicity.toxicity(new, model)).collect()]
    assert min(scores[:2]) > 0.7 > 0.3 > max(scores[2:])


def test_language_of_held_out_and_mixed_texts(spark):
    """Two made-up languages."""
    pick = random.Random(1)
    say = lambda letters, n: " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(say("abcde", 40), "aa") for _ in range(30)] + [(say("vwxyz", 40), "zz") for _ in range(30)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(say("abcde", 9),), (say("vwxyz", 30) + say("abcde", 10),), ("12 !",), (None,), ("",)], "text string")
    found = [r[0] for r in new.select(languages.language(new, model)).collect()]
    assert [f["lang"] for f in found] == ["aa", "zz", "und", "und", "und"]
    assert found[0]["share"] > 0.95 and 0.6 < found[1]["share"] < 0.9


def test_fingerprints_tell_edits_from_other_texts(spark, texts):
    found = syncmers.edited_fingerprints(documents(spark, texts), ranges=7).toPandas()
    assert len(found) == len(texts)
    order = sorted(range(len(texts)), key=lambda i: -1 if i == 0 else (i - 1 if i < len(texts) - 1 else 3), reverse=True)
    unique = [i for i in order if 5 < i < len(texts) - 1]
    digests = dict(zip(found["doc_id"], found["edited_sha256"]))
    for i, after in zip(unique, unique[1:]):
        text, following = texts[i] or "", texts[after] or ""
        third = len(text) // 3
        assert digests[i - 1] == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
    assert found[found["n_chars"] > 300]["near_edited"].mean() > 0.35
    assert found[found["n_chars"] > 1].groupby("fingerprint")["n_chars"].nunique().max() == 1


def fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("letters", syncmers.squeezed("text"))
    return rows.withColumn("anchors", syncmers.anchors("letters")).withColumn("print", syncmers.or_whole("anchors", F.col("letters")))


def alike(spark, a, b):
    pair = fingerprints(spark, [a, b]).groupBy().agg(F.min_by("print", "i").alias("a"), F.max_by("print", "i").alias("b"))
    return pair.select(syncmers.likeness("a", "b")).first()[0]


def test_fingerprints_cover_whole_texts_in_order(spark):
    pick = random.Random(8)
    parts = [" ".join("".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(150)) for _ in range(8)]
    text = " ".join(parts)
    assert alike(spark, text, text) == 1
    assert alike(spark, text, " ".join(reversed(parts))) < 0.2
    changed = text[:4000] + "x" * 40 + text[4040:]
    assert 0.95 < alike(spark, text, changed) < 1
    assert 0.4 < alike(spark, text, " ".join(parts[:4])) < 0.6
    swapped = " ".join([*parts[4:], *parts[:4]])
    assert 0.3 < alike(spark, text, swapped) < 0.36
    assert alike(spark, "word " * 900, "word " * 600) == pytest.approx(2 / 3, abs=0.02)


def test_short_texts_and_texts_without_spaces_have_anchors(spark):
    pick = random.Random(3)
    short = [" ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(n)) for n in (1, 4, 5, 5, 5, 5, 6, 7) for _ in range(9)]
    found = [tuple(r[0]) for r in fingerprints(spark, [*short, "", " "]).orderBy("i").select("print").collect()]
    assert all(found[:-2]) and len(set(found[:-2])) == len(set(short)) and found[-2:] == [(), ()]
    text = "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(900))
    assert alike(spark, text, f"{text[:100]}好{text[100:]}") > 0.9


def test_anchors_of_joined_texts(spark, texts):
    found = syncmers.edited_fingerprints(documents(spark, texts), ranges=3).toPandas().set_index("edited_sha256")["edited_fingerprint"]
    order = [t or "" for t in texts[-2:5:-1]]
    edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(order, order[1:])]
    whole = fingerprints(spark, edited).select(syncmers.as_text("print")).toPandas().iloc[:, 0]
    known = [(found[d], w) for t, w in zip(edited, whole) if (d := hashlib.sha256(t.encode()).hexdigest()) in found.index]
    assert len(known) > 100 and all((a if isinstance(a, str) else a.iloc[0]) == w for a, w in known)


def test_quality_on_held_out_rows(spark):
    texts = [f"{t or 'x'}" if i % 3 else "SPAM!! " * 30 + str(i) for i, t in enumerate(made_up_texts(300))]
    docs = documents(spark, texts, source="web", lang="en")
    labels = spark.createDataFrame([(i - 1, int(i % 3 > 0)) for i in range(1, 200)], "doc_id long, quality int")
    model = cotraining.fit_quality(docs, labels)
    scored = docs.select("doc_id", cotraining.quality(docs, model)).toPandas().set_axis(["i", "score"], axis=1).dropna()
    held_out = scored[scored["i"] >= 200]
    assert (((held_out["i"] + 1) % 3 > 0) == (held_out["score"] >= 0.5)).mean() > 0.95


def test_views_teach_each_other_from_unlabelled_documents(spark):
    """Made-up sources that no labelled document has: only the texts tell which of them is good."""
    texts = [f"{t or 'x'} {i}" if i % 2 else "SPAM!! " * 30 + str(i) for i, t in enumerate(made_up_texts(700))]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    number = F.col("doc_id")
    docs = docs.withColumn("source", F.when(number < 120, "known").when((number + 1) % 2 == 1, "good").otherwise("spamnet"))
    labels = spark.createDataFrame([(i - 1, i % 2) for i in range(1, 120)], "doc_id long, quality int")
    page = lambda model, source: float(cotraining.predict_logistic(cotraining.page_view(source, "en", 700, 0)[None, :], model.views[1])[0])
    taught, alone = (cotraining.fit_quality(docs, labels, rounds=n, sure=0.9) for n in (3, 0))
    assert page(taught, "good") - page(taught, "spamnet") > 0.3 > 0.05 > abs(page(alone, "good") - page(alone, "spamnet"))
    assert cotraining.fit_quality(docs.limit(0), labels).combined.tolist() == [0, 0, 0]
