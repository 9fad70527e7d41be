"""Which tokens of two tokenizers end at the same places of a text.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and these places cut both sequences into groups that
spell the same bytes.  How often a pair of ids is linked in the whole corpus
tells how good a match it is.

Equal texts are tokenized and aligned once: rows are shuffled by their full
text, each distinct text is aligned with its number of copies as weight, and the
result is joined back to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import materialize

BATCH_BYTES = 1 << 20
KEPT_WORDS = 400_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the piece tokenizer in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 for itself, then 256 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Each id's bytes, and how it is written before each mark that can follow it."""

    def __init__(self, entries: list[bytes], last: str):
        self.entry = entries.__getitem__
        self.sizes = np.array([len(e) for e in entries])
        self.written = np.array([[f"{i}{mark}" for i in range(len(entries))] for mark in (",", last)], object)


def linked_words(a: Vocabulary, b: Vocabulary, ours: tuple[list[int], ...], theirs: tuple[list[int], ...]):
    """``(tokens of each, groups, groups' ids, linked pairs)`` of words that both vocabularies spell."""
    sides = []
    for vocabulary, lists in ((a, ours), (b, theirs)):
        ids = np.fromiter(chain.from_iterable(lists), np.int64)
        sides.append((ids, np.cumsum([0, *map(len, lists)]), np.cumsum(vocabulary.sizes[ids])))
    (x, firsts, ends), (y, other_firsts, other_ends) = sides
    last, other_last = np.isin(ends, other_ends, True, kind="table"), np.isin(other_ends, ends, True, kind="table")
    # Groups in turn, the first tokenizer's ids before the other's.
    group, other_group = np.cumsum(last) - last, np.cumsum(other_last) - other_last
    order = np.argsort(np.concatenate((2 * group, 2 * other_group + 1)), kind="stable")
    written = np.concatenate((a.written[last.astype(int), x], b.written[other_last.astype(int), y]))[order].tolist()
    pairs = (x[last] << 32 | y[other_last]).tobytes()
    links = np.concatenate(([0], np.cumsum(last)))[firsts].tolist()
    firsts, other_firsts = firsts.tolist(), other_firsts.tolist()
    for i in range(len(ours)):
        low, high = firsts[i], firsts[i + 1]
        other_low, other_high = other_firsts[i], other_firsts[i + 1]
        text = "".join(written[low + other_low : high + other_high])
        yield high - low, other_high - other_low, links[i + 1] - links[i], text, pairs[8 * links[i] : 8 * links[i + 1]]


class Aligner:
    """Aligns texts word by word and keeps the words it has seen, up to a bounded number.

    A word starts with its space.  No token of either vocabulary has a space
    after a letter or mark, so both tokenizers cut between words, and a
    word's tokens don't depend on the text around it.
    """

    cut = staticmethod(re.compile(r"(?<=\S)(?= )").split)

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_letters()
        names = self.bytewise.get_vocab()
        entries = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            entries[i] = bytes(map(letters.get, name)) if all(c in letters for c in name) else name.encode()
        self.pieces = p = SentencePieceProcessor(model_file=piece_file)
        spelled = [bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.vocab_size())]
        if any(re.search(r"\S ", e.decode(errors="replace")) for e in (*entries, *spelled)):
            raise ValueError("a token spans the end of a word")
        self.a, self.b, self.space = Vocabulary(entries, "|"), Vocabulary(spelled, ";"), p.piece_to_id("▁")
        self.known: dict[str, tuple | None] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list({w for w in words if w not in self.known})
        if not new:
            return
        ours = [e.ids for e in self.bytewise.encode_batch_fast(new, add_special_tokens=False)]
        # The piece tokenizer puts the first space in front by itself, but not before nothing.
        theirs = [ids or [self.space] for ids in self.pieces.encode([w[1:] for w in new], num_threads=1)]
        self.known.update(dict.fromkeys(new))
        rows = [r for r in zip(new, ours, theirs) if all(b"".join(map(v.entry, ids)) == r[0].encode() for v, ids in zip((self.a, self.b), r[1:]))]
        if rows:
            new, ours, theirs = zip(*rows)
            self.known.update(zip(new, linked_words(self.a, self.b, ours, theirs)))

    def align(self, texts: list[str]):
        """``(n_a, n_b, n_groups, digest, linked pairs)`` per text; None where the tokens don't spell it."""
        cut = [self.cut(f" {t}") for t in texts]
        self._learn([w for words in cut for w in words])
        for words in cut:
            found = [self.known[w] for w in words]
            if words == [" "] or None in found:
                yield None
                continue
            n_a, n_b, n_groups, written, pairs = zip(*found)
            yield sum(n_a), sum(n_b), sum(n_groups), hashlib.sha256("".join(written)[:-1].encode()).hexdigest(), np.frombuffer(b"".join(pairs), np.int64)


@cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's aligner; it outlives a task."""
    return Aligner(byte_file, piece_file)


ALIGNED = "text_id binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<a:int,b:int,n:int>>"


def align_distinct(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Alignment of each row of ``texts`` (text_id, copies, text), with the pairs of ids linked in it and how often."""

    def align(batches):
        tool = aligner(byte_file, piece_file)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            edges = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=-1, append=-1))
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                part = batch.slice(low, high - low)
                rows, pairs = [], []
                for found in tool.align(part.column("text").to_pylist()):
                    *row, linked = found or (0, 0, 0, "", np.zeros(0, np.int64))
                    rows.append(row)
                    pairs.append(np.unique(linked, return_counts=True))
                keys, counts = (np.concatenate(x) for x in zip(*pairs))
                links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (keys >> 32, keys & 0xFFFFFFFF, counts)], ["a", "b", "n"])
                bounds = np.cumsum([0, *(len(p[0]) for p in pairs)])
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 3, pa.string()])]
                yield pa.record_batch([part.column("text_id"), part.column("copies"), *columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), links)], names=names)

    names = ["text_id", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
    return texts.select("text_id", "copies", "text").mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, count, best)`` for all linked pairs of ids; ``best`` marks the most frequent ones of each ``b``.

    Of two linked tokens, one ends the other.  So there are at most as many
    pairs as both vocabularies have bytes, whatever the corpus: some
    hundred thousand.
    """
    counts = aligned.select("copies", F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.sum(F.col("copies") * F.col("link.n")).alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, key: str = "doc_id", text: str = "text", byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    Returns per row ``key``; ``n_a`` and ``n_b``, the tokens of the byte-level and
    the piece tokenizer; ``n_groups``, the stretches between places where both
    end; ``n_links``, the pairs of tokens that end there; ``n_best``, the links
    whose pair of ids is the corpus's most frequent one for its piece, ties
    included; ``count_sum``, the corpus counts of all links added up; and
    ``groups_sha256``, a digest of the groups' ids.  NULL and empty texts, and
    texts that either tokenizer can't spell, have no tokens: zeros and an
    empty digest.  Rows may share keys.
    """
    files = tokenizer_files() if byte_file is None or piece_file is None else ()
    byte_file, piece_file = byte_file or files[0], piece_file or files[1]
    text_id = F.unhex(F.md5(text))
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    distinct = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("text_id", F.unhex(F.md5("text")))
    aligned = materialize(align_distinct(distinct, byte_file, piece_file), "aligned")
    counts = materialize(link_counts(aligned), "link_counts")
    # Bounded by the vocabularies, see link_counts.
    linked = aligned.select("text_id", F.explode("links").alias("link")).select("text_id", "link.*").join(F.broadcast(counts), ["a", "b"])
    sums = linked.groupBy("text_id").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    measures = aligned.drop("links", "copies").join(sums, "text_id", "left")
    found = rows.select(key, text_id.alias("text_id")).join(measures, "text_id", "left")
    return found.select(key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
