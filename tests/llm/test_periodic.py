"""Periodic runs against a search over all periods, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from barsmith.llm.periodic import collapse_runs, run_report
from tests.llm.test_operators import documents


def every_run(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts(n: int) -> list[str | None]:
    """Words of few letters, many with a periodic ending, in odd white space."""
    pick = random.Random(6)
    texts: list[str | None] = [None, "", " ", "one", "a " * 5000, "\x1c \x85 \xa0 " * 9, "x y\x0bz " * 7]
    while len(texts) < n:
        words = [pick.choice(pick.choice(["ab", "abc", "abcdefghij"])) for _ in range(pick.choice([5, 13, 40, 90]))]
        start = pick.randrange(len(words))
        period = 1 + pick.randrange(max(1, (len(words) - start) // 2))
        if pick.random() < 0.6:
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(pick.choice([" ", "\n ", "\t"]).join(words) + pick.choice(["", " "]))
    return texts


@pytest.mark.parametrize("least", [2, 3, 12])
def test_runs_match_a_search_over_all_periods(spark, least):
    docs = documents(spark, periodic_texts(250))
    for text, found in docs.select("text", collapse_runs("text", least)).collect():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words, least) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_longest_run(spark):
    text = "z " + "a b " * 6 + "q " + "c d e " * 4 + "r"
    (row,) = run_report(documents(spark, [text, text]).limit(1)).collect()
    assert tuple(row)[1:6] == (2, 1, 12, 2, 6000)
    assert row["runs_sha256"] == hashlib.sha256(b"1,12,2\n14,12,3\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"z a b q c d e r").hexdigest()
    (row,) = run_report(documents(spark, [None, None]).limit(1)).collect()
    assert tuple(row)[1:6] == (0, None, None, None, None)
    assert run_report(documents(spark, [text, text]).limit(0)).count() == 0
