"""CSV replay parsing and file rules on made-up files."""

from __future__ import annotations

import datetime as dt

import pytest
from barsmith.operators.metrics import rolling_metrics
from barsmith.plans.ingest import ingest_csv_file, ingest_poll, rebuild_metrics
from barsmith.sources import csv_replay as C
from barsmith.sources.snapshots import SnapshotTable
from tests.builders import GOLDEN, bars_df, lines_df, responses_df, series_body, watchlist_df

HEADER = "Date,Ticker,Open,High,Low,Close,Volume,curr_timestamp"
ROW1 = "2025-01-07,AAA,100.0,112.0,99.0,110.0,1100,2025-02-01 00:00:00"
ROW2 = "2025-01-06,AAA,98.0,102.0,97.0,100.0,1000,2025-02-01 00:00:00"


def test_parse_dates_is_strict(spark):
    files = {"d.csv": ["Date,curr_timestamp", "2024/03/05,2024-03-05 10:00:00.1234567", "2024-03-05,2024-03-05 10:00:00.5", ","]}
    rows = {r.line_no: r for r in C.parse_dates(lines_df(spark, files)).collect()}
    assert rows[2].date is None and rows[2].curr_timestamp is None
    assert rows[3].date == dt.date(2024, 3, 5) and rows[3].curr_timestamp == dt.datetime(2024, 3, 5, 10, 0, 0, 500000)
    assert rows[4].date is None and rows[4].stamp_text == ""


def test_accepted_file_inserts_changes_and_leaves_rows(spark, tmp_path):
    # A made-up file over two stored bars: one equal, one corrected; its third row is new.
    stored = bars_df(spark, GOLDEN[:2])
    new = "2025-01-08,AAA,110,112,98,99,1200,2025-02-02 00:00:00"
    same, changed = ROW2.replace("02-01", "02-02"), ROW1.replace("110.0", "111.0").replace("02-01", "02-02")
    bars, metrics = SnapshotTable(spark, str(tmp_path / "bars")), SnapshotTable(spark, str(tmp_path / "metrics"))
    report = ingest_csv_file(lines_df(spark, {"ok.csv": [HEADER, same, changed, new]}), "ok.csv", bars, metrics, seed=stored)
    assert report.verdict == "accepted"
    got = {str(r.date): (r.close, r.volume, r.curr_timestamp.day) for r in bars.read().collect()}
    assert got == {"2025-01-06": (100.0, 1000, 1), "2025-01-07": (111.0, 1100, 2), "2025-01-08": (99.0, 1200, 2)}
    assert metrics.read().count() == 3


def test_refresh_after_a_stop_between_the_two_writes(spark, tmp_path):
    """The first run writes bars but no metrics; repeating it must equal a full rebuild."""
    bars, metrics = SnapshotTable(spark, str(tmp_path / "bars")), SnapshotTable(spark, str(tmp_path / "metrics"))
    bars.write(bars_df(spark, GOLDEN[:6]))
    rebuild_metrics(bars.read(), metrics)
    poll = dt.datetime(2025, 1, 14, 18)
    body = series_body([("2025-01-07", "100", "112", "99", "111", "1100"), ("2025-01-14", "90", "92", "89", "90", "1600")])
    responses = responses_df(spark, [(1, "AAA", poll, poll, 200, body)])

    class Stops(SnapshotTable):
        def write(self, df, create_only=False):
            raise RuntimeError("made-up stop before the metrics were written")

    with pytest.raises(RuntimeError):
        ingest_poll(responses, watchlist_df(spark), str(poll), bars, Stops(spark, metrics.path), incremental_metrics=True)
    ingest_poll(responses, watchlist_df(spark), str(poll), bars, metrics, incremental_metrics=True)
    order = ["ticker", "date"]
    assert metrics.read().orderBy(*order).collect() == rolling_metrics(bars.read()).select(*metrics.read().columns).orderBy(*order).collect()
