"""What successive polls repeat is neither moved nor worked out again.  All polls are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barsmith.operators import polls as P
from barsmith.operators.metrics import rolling_metrics
from barsmith.sources.snapshots import SnapshotTable
from tests.builders import GOLDEN, bars_df, responses_df, series_body, watchlist_df


def at(day: int) -> dt.datetime:
    return dt.datetime(2025, 3, day, 18)


def response(n: int, ticker: str, day: int, *bars: tuple[str, str]):
    return (n, ticker, at(day), at(day), 200, series_body([(d, "1", "9", "1", close, "5") for d, close in bars]))


def test_verdicts_from_entries_with_redeliveries(spark):
    same, other = [("2025-02-27", "3"), ("2025-02-28", "3")], [("2025-02-28", "4"), ("2025-03-01", "4")]
    rows = [
        response(1, "AAA", 1, *same), response(2, "AAA", 1, *same), response(3, "BBB", 1, *other),  # one came twice
        response(4, "AAA", 2, *same), response(5, "AAA", 2, *other),  # two answers for one date
        response(6, "AAA", 3, ("2025-02-30", "3")), response(7, "AAA", 4, ("2025-02-28", "-3")),
        (8, "AAA", at(5), at(5), 500, None),
    ]
    r, wl = responses_df(spark, rows), watchlist_df(spark)
    entries, polls = P.typed_poll_entries(r, wl), P.polls_of_requested(r, wl)
    judged = {x.batch_ts.day: x.asDict() for x in P.judge_entries(entries, polls).collect()}
    assert {d: (x["bars"], x["verdict"], x["repeated_keys"]) for d, x in judged.items()} == {
        1: (4, "accepted", 0), 2: (4, "rejected", 1), 3: (1, "rejected", 0), 4: (1, "rejected", 0), 5: (0, "empty", 0),
    }
    assert judged == {x.batch_ts.day: x.asDict() for x in P.poll_verdicts(P.collapse_redeliveries(entries), polls).collect()}


def test_repeated_bars_are_not_folded_again(spark):
    """One bar stays as it is, one is corrected, and one goes back to its first value."""
    closes = {"2025-02-26": "3333", "2025-02-27": "3344", "2025-02-28": "3433"}
    rows = [response(n, "AAA", n, *[(d, c[n - 1]) for d, c in closes.items()]) for n in (1, 2, 3, 4)]
    r, wl, stored = responses_df(spark, rows), watchlist_df(spark), bars_df(spark, GOLDEN[:4])
    entries = P.typed_poll_entries(r, wl)
    every = P.accepted_batches(entries, P.judge_entries(entries, P.polls_of_requested(r, wl)))
    none = every.where(F.lit(False))
    steps = P.changing_steps(every, apart=none)
    assert {str(x.date): x["count"] for x in steps.groupBy("date").count().collect()} == {"2025-02-26": 1, "2025-02-27": 2, "2025-02-28": 4}
    folded, whole = P.fold_polls(stored, steps), P.fold_polls(stored, every)
    assert sorted(P.final_bars(folded).collect()) == sorted(P.final_bars(whole).collect())
    assert sorted(P.change_log(folded).collect()) == sorted(P.change_log(whole).collect())
    assert P.changing_steps(every, apart=every.where("date = '2025-02-26'")).where("date = '2025-02-26'").count() == 4


def test_snapshots_are_written_with_zstd(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3))
    files = list((tmp_path / "t").rglob("part-*.parquet"))
    assert files and all(f.name.endswith(".zstd.parquet") for f in files) and table.read().count() == 3
