"""Token ids of many texts, encoding each different word once per worker.

For a tokenizer that drops white space, a text's ids are the ids of its
words in turn.  Words repeat, so a worker keeps the ids of words it has seen
(a bounded number) and only new ones reach the tokenizer.  Texts that contain
an added token, such as an end mark, go through the tokenizer whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_WORDS = 400_000
_PLAIN = re.compile(r"[a-zß-öø-ÿ]+").fullmatch
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes with the ``tokenizers`` file at ``path``, adding no special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True  # lower-casing can make a word look like one
        self.added = "|".join(re.escape(t.content) for t in self.full.get_added_tokens_decoder().values())
        # Lower-case letters only: already normal, and one piece for the merges.  Both share one model in memory.
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 18, np.int64)
        self.counts = np.zeros(1 << 18, np.int64)
        self.used = 0

    def _learn(self, words: list[str], encoder) -> None:
        encoded = encoder.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)) if len(ids) else np.zeros(len(words), np.int64)
        first, size = len(self.known), len(self.known) + len(words)
        if size > len(self.starts):
            self.starts, self.counts = (np.concatenate([x, np.zeros(max(len(x), len(words)), np.int64)]) for x in (self.starts, self.counts))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[first:size] = self.used + np.cumsum(counts) - counts
        self.counts[first:size] = counts
        self.used += len(ids)
        self.known.update(zip(words, range(first, size)))

    def _whole(self, texts: list[str]) -> list[list[int]]:
        self.full.encode_special_tokens = False
        try:
            return [self.full.encode(t, add_special_tokens=False).ids for t in texts]
        finally:
            self.full.encode_special_tokens = True

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the bounds of each text in it.

        ``end_id`` follows each text.  NULL counts as empty.
        """
        texts = pc.fill_null(texts, "")
        with_added = pc.match_substring_regex(texts, self.added) if self.added else pa.array([False] * len(texts))
        whole = self._whole(texts.filter(with_added).to_pylist())
        texts = pc.ascii_lower(pc.if_else(with_added, "", texts) if whole else texts)
        # A comma or full stop after a letter starts a new piece anyway; apart, words repeat more often.
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"(\p{L})([.,])", r"\1 \2"))
        bounds, flat = words.offsets.to_numpy().astype(np.int64), words.flatten().dictionary_encode()
        different = flat.dictionary.to_pylist()
        if len(self.known) + len(different) > KEPT_WORDS:
            self.forget()
        new = [w for w in different if w not in self.known]
        for encoder, part in ((self.plain, [w for w in new if _PLAIN(w)]), (self.full, [w for w in new if not _PLAIN(w)])):
            if part:
                self._learn(part, encoder)
        places = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        places = places[flat.indices.to_numpy(zero_copy_only=False)] if len(flat) else places
        counts = self.counts[places]
        before = np.concatenate(([0], np.cumsum(counts)))
        bounds = before[bounds - bounds[0]]  # in ids without end marks
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.starts[places] - before[:-1], counts)]
        if whole:
            rows, sizes = np.flatnonzero(with_added), np.array([len(x) for x in whole])
            ids = np.insert(ids, np.repeat(bounds[rows], sizes), np.concatenate(whole).astype(np.uint32))
            more = np.zeros(len(bounds), np.int64)
            more[rows + 1] = sizes
            bounds = bounds + np.cumsum(more)
        return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_batches(batches, path: str, end_id: int, key: str, text: str, rows: int = 500, keep_words: bool = True):
    """``(keys, ids, bounds)`` for slices of Arrow record batches, ``rows`` texts at a time.

    With ``keep_words``, the worker's next task finds the words of this one encoded;
    otherwise the encoder's memory is free for other work.
    """
    encoder = word_encoder(path)
    try:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, bounds = encoder.encode(part.column(text), end_id)
                yield part.column(key), ids, bounds
    finally:
        if not keep_words:
            _encoders.clear()
