"""Merge outcomes on made-up stored rows and batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import merge as G
from barsmith.operators import polls as P
from barsmith.plans import ingest
from barsmith.schema import BATCH_COLUMNS
from barsmith.sources.snapshots import SnapshotTable
from tests.builders import GOLDEN, T0, T1, bars_df

STORED = GOLDEN[:4]
BATCH = [
    GOLDEN[1],
    ("AAA", "2025-01-08", 110, 112, 98, 101, 1200),
    ("AAA", "2025-01-09", 99, 101, 98, 99, 1301),
    GOLDEN[4],
]


def batch_df(spark, rows=BATCH, stamp=T1):
    return bars_df(spark, rows, stamp).toDF(*BATCH_COLUMNS)


def by_date(df):
    return {r.date.isoformat(): r for r in df.collect()}


def test_each_outcome(spark):
    out = by_date(G.upsert_bars(bars_df(spark, STORED), batch_df(spark)))
    assert out["2025-01-06"].curr_timestamp == T0
    assert out["2025-01-07"].curr_timestamp == T0
    assert (out["2025-01-08"].close, out["2025-01-08"].curr_timestamp) == (101.0, T1)
    assert (out["2025-01-09"].volume, out["2025-01-09"].curr_timestamp) == (1301, T1)
    assert out["2025-01-10"].curr_timestamp == T1
    assert len(out) == 5


def test_parts_of_the_merge(spark):
    stored, batch = bars_df(spark, STORED), batch_df(spark)
    assert [r.date.isoformat() for r in G.insert_new_bars(stored, batch).collect()] == ["2025-01-10"]
    changed = {r.date.isoformat(): list(r.changed) for r in G.detect_changed_bars(stored, batch).collect()}
    assert changed == {"2025-01-08": ["close"], "2025-01-09": ["volume"]}
    updated = by_date(G.update_changed_bars(stored, batch))
    assert set(updated) == {"2025-01-07", "2025-01-08", "2025-01-09"}
    assert updated["2025-01-07"].curr_timestamp == T0
    counts = G.merge_counts(stored, batch).first()
    assert (counts.inserted, counts.updated, counts.unchanged, counts.retained) == (1, 2, 1, 1)


def test_replay_changes_nothing_and_old_stamp_still_wins(spark):
    once = G.upsert_bars(bars_df(spark, STORED), batch_df(spark))
    twice = G.upsert_bars(once, batch_df(spark, stamp=dt.datetime(2025, 3, 1)))
    assert sorted(once.collect()) == sorted(twice.collect())
    older = batch_df(spark, [("AAA", "2025-01-06", 98, 102, 97, 99, 1000)], stamp=dt.datetime(2024, 1, 1))
    row = by_date(G.upsert_bars(twice, older))["2025-01-06"]
    assert (row.close, row.curr_timestamp) == (99.0, dt.datetime(2024, 1, 1))


def test_first_load_and_repeated_keys(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "bars"))
    ingest.create_keyed_table(batch_df(spark), table)
    assert table.read().count() == 4
    assert table.key() == ["date", "ticker"]
    with pytest.raises(FileExistsError):
        ingest.create_keyed_table(batch_df(spark), table)
    other = SnapshotTable(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError):
        ingest.create_keyed_table(batch_df(spark, BATCH + [BATCH[0]]), other)
    assert not other.exists()


def test_failed_write_keeps_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "bars"))
    table.write(bars_df(spark, STORED))
    bad = bars_df(spark, STORED).withColumn("close", F.expr("assert_true(close < 0)").cast("double"))
    with pytest.raises(Exception):
        table.write(bad)
    assert table.latest() == 1 and table.read().count() == 4
    assert table.write(bars_df(spark)) == 3


def test_fold_equals_polls_applied_one_by_one(spark):
    stored = bars_df(spark, STORED)
    polls = [
        (dt.datetime(2025, 2, 3), BATCH),
        (dt.datetime(2025, 2, 4), [("AAA", "2025-01-08", 110, 112, 98, 99, 1200), GOLDEN[5]]),
        (dt.datetime(2025, 2, 5), [GOLDEN[5], ("BBB", "2025-01-06", 50, 50, 50, 50, 0)]),
    ]
    seq = stored
    for stamp, rows in polls:
        seq = G.upsert_bars(seq, batch_df(spark, rows, stamp))
    accepted = None
    for stamp, rows in polls:
        part = bars_df(spark, rows, stamp).withColumn("batch_ts", F.lit(stamp).cast("timestamp_ntz"))
        accepted = part if accepted is None else accepted.unionByName(part)
    folded = P.fold_polls(stored, accepted)
    assert sorted(P.final_bars(folded).collect()) == sorted(seq.collect())
    log = {(r.batch_ts, r.date.isoformat()): r.action for r in P.change_log(folded).collect()}
    assert log[(dt.datetime(2025, 2, 4), "2025-01-08")] == "update"
    assert log[(dt.datetime(2025, 2, 4), "2025-01-13")] == "insert"
    assert (dt.datetime(2025, 2, 5), "2025-01-13") not in log


def test_incremental_refresh_equals_full_rebuild(spark):
    from barsmith.operators.metrics import rolling_metrics

    stored = bars_df(spark, GOLDEN[:10] + GOLDEN[12:])
    batch = batch_df(spark, [("AAA", "2025-01-08", 110, 112, 98, 101, 1200), GOLDEN[10], GOLDEN[11]])
    after = G.upsert_bars(stored, batch)
    touched = ingest.touched_keys(stored, batch)
    refreshed = ingest.refresh_metrics(after, touched, rolling_metrics(stored), context=10)
    full = rolling_metrics(after)
    a = sorted(tuple(r) for r in refreshed.select(*full.columns).collect())
    b = sorted(tuple(r) for r in full.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        for u, v in zip(x[3:], y[3:]):
            assert (u is None and v is None) or u == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_metric_changes_reach_ten_rows_forward(spark):
    # Made-up correction of AAA's third close; later rows inherit it through
    # the return and the 7/10-row frames, and rows before it never change.
    stored = bars_df(spark)
    batch = batch_df(spark, [("AAA", "2025-01-08", 110, 112, 98, 101, 1200)])
    after = G.upsert_bars(stored, batch)
    changes = ingest.metric_changes(stored, after, ingest.touched_keys(stored, batch)).collect()
    dates = sorted(r.date.isoformat() for r in changes)
    aaa = [d for t, d, *_ in GOLDEN if t == "AAA"]
    assert dates == aaa[2:]
    assert {r.change for r in changes} == {"recomputed"}
    first = [r for r in changes if r.date.isoformat() == "2025-01-08"][0]
    assert first.old_daily_return == pytest.approx(-0.1) and first.new_daily_return == pytest.approx(-0.0818181818)
