"""Alignment of two tokenizers against a plain computation over whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

from barsmith.llm.alignment import aligner, align_tokenizers, tokenizer_files
from tests.llm.test_operators import documents, made_up_texts

# Made up for the test: marks of the tokenizers, odd white space and letters of several bytes.
ODD_TEXTS = [
    *["a ", " a", "  ", "a  b", "a\n b", "a\t\t  b \n", "<|endoftext|> x", "don't  's", "▁x", "a ▁ b", "漢字 😀 é 　 x　 y"],
    *["\xa0 a\xa0b \x85 c", "<s> </s><unk> <0x41>", "x\x1c y \x1f z", "ﬁ  ﬁ", "\r\n\r\n  x"],
]


def groups(text: str | None):
    """Pairs of id lists between places where a token of each ends."""
    tool, data = aligner(*tokenizer_files()), f" {text}".encode()
    if not text:
        return []
    sides = tool.bytewise.encode(f" {text}", add_special_tokens=False).ids, tool.pieces.encode(text)
    ends = []
    for ids, vocabulary in zip(sides, (tool.a, tool.b)):
        if b"".join(map(vocabulary.entry, ids)) != data:
            return []
        ends.append([sum(len(vocabulary.entry(i)) for i in ids[: n + 1]) for n in range(len(ids))])
    found, low = [], 0
    for high in sorted(set(ends[0]) & set(ends[1])):
        found.append(tuple([i for i, e in zip(ids, at) if low < e <= high] for ids, at in zip(sides, ends)))
        low = high
    return found


def test_alignment_matches_whole_texts(spark):
    texts = [*made_up_texts(60), *ODD_TEXTS]
    texts = [t for t in texts if len(t or "") < 3000]
    texts += texts[20:30] * 3
    want = [groups(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for found in want for a, b in found)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = []
    for found in want:
        links = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        best = sum(counts[x] == highest[x[1]] for x in links)
        digest = hashlib.sha256(written.encode()).hexdigest() if found else ""
        rows.append((sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found), best, sum(counts[x] for x in links), digest))
    got = align_tokenizers(documents(spark, texts)).drop("doc_id")
    assert sorted(map(tuple, got.collect())) == sorted(rows)
    assert align_tokenizers(documents(spark, texts).limit(0)).count() == 0
