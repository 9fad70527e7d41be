"""Classification, explode and typing of made-up API responses."""

from __future__ import annotations

import datetime as dt
import json

from barsmith.operators import polls as P
from barsmith.sources import responses as R
from tests.builders import responses_df, series_body, watchlist_df

P0 = dt.datetime(2025, 1, 7, 18, 0)
L0 = dt.datetime(2025, 1, 7, 18, 5)
GOOD = series_body([("2025-01-07", "100.0", "112.0", "99.0", "110.0", "1100"), ("2025-01-06", "98.0", "102.0", "97.0", "100.0", "1000")])


def resp(i, body, status=200, ticker="AAA", ts=P0):
    return (i, ticker, ts, L0 + dt.timedelta(minutes=i), status, body)


def test_classes(spark):
    # Made-up bodies, several deliberately broken.
    rows = [
        resp(1, GOOD),
        resp(2, GOOD, status=None),
        resp(3, "", status=404),
        resp(4, "<html>oops</html>", status=500),
        resp(5, "<html>oops</html>"),
        resp(6, GOOD[:60]),
        resp(7, '{"Note": "slow down"}'),
        resp(8, '{"Time Series (Daily)": {}}'),
        resp(9, "[1]"),
        resp(10, "null"),
        resp(11, None, status=503),
        resp(12, '{"Time Series (Daily)": "x"}'),
        resp(13, GOOD + " trailing"),
        resp(14, GOOD + GOOD),
        resp(15, GOOD.replace('"', "'")),
        resp(16, json.dumps({"Time Series (Daily)": '{"2025-01-07": {"4. close": "1"}}'})),
        resp(17, f" {GOOD}\n"),
        resp(18, f"{GOOD},{GOOD}"),
        resp(19, f"{GOOD}]{{}}"),
        resp(20, f'{GOOD},{{"closing":""}}]{{}}'),
        resp(21, f"{GOOD},"),
        resp(22, ""),
    ]
    got = {r.response_id: (r["class"], r.n_dates) for r in R.classify_with_counts(responses_df(spark, rows)).collect()}
    assert got == {
        1: ("ok", 2), 2: ("ok", 2), 3: ("http_error", 0), 4: ("http_error", 0), 5: ("bad_json", 0),
        6: ("bad_json", 0), 7: ("no_series", 0), 8: ("no_series", 0), 9: ("bad_json", 0),
        10: ("bad_json", 0), 11: ("http_error", 0), 12: ("no_series", 0),
        13: ("bad_json", 0), 14: ("bad_json", 0), 15: ("bad_json", 0), 16: ("no_series", 0), 17: ("ok", 2), 18: ("bad_json", 0),
        19: ("bad_json", 0), 20: ("bad_json", 0), 21: ("bad_json", 0), 22: ("bad_json", 0),
    }


def test_repeated_date_keeps_later_entry(spark):
    body = series_body([("2025-01-07", "1", "1", "1", "1.5", "10"), ("2025-01-06", "1", "1", "1", "1", "10"), ("2025-01-07", "2", "2", "2", "2.5", "20")])
    df = responses_df(spark, [resp(1, body)])
    rows = {r.date_key: r for r in R.explode_daily_series(df).collect()}
    assert len(rows) == 2 and rows["2025-01-07"].close_text == "2.5"
    rep = R.repeated_dates_in_responses(df).collect()
    assert [(r.date_key, r.occurrences, r.kept_close) for r in rep] == [("2025-01-07", 2, "2.5")]


def test_typing_and_quarantine(spark):
    body = series_body(
        [
            ("2025-02-30", "1", "1", "1", "1", "1"),
            ("2025-01-02", "1", "1", "1", None, "1"),
            ("2025-01-03", "n/a", "1", "1", "1", "1"),
            ("2025-01-06", "1", "1", "1", "1", "12.5"),
            ("2025-01-07", "1", "1", "1", "1", "-5"),
            ("2025-01-08", "0", "0", "0", "0", "0"),
        ]
    )
    df = responses_df(spark, [resp(1, body)])
    typed = {r.date_key: r for r in R.cast_bar_fields(df).collect()}
    assert typed["2025-02-30"].Date is None
    assert typed["2025-01-06"].Volume is None
    assert typed["2025-01-03"].Open is None
    assert typed["2025-01-08"].Close == 0.0
    reasons = {r.date_key: r.reason for r in R.response_quarantine(df).collect()}
    assert reasons == {"2025-02-30": "bad_date", "2025-01-02": "missing_field", "2025-01-03": "bad_number", "2025-01-06": "bad_number", "2025-01-07": "negative"}
    # Each field is read once, not again for every use of its value.
    plan = R.response_quarantine(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") == 5


def test_poll_verdicts_and_redeliveries(spark):
    bad = series_body([("2025-01-08", "1", "1", "1", "1", "-5")])
    rows = [
        resp(1, GOOD, ticker="AAA"),
        resp(2, GOOD, ticker="AAA"),  # identical re-delivery counts once
        resp(3, GOOD, ticker="BBB", ts=P0 + dt.timedelta(days=1)),
        resp(4, GOOD.replace("110.0", "111.0"), ticker="BBB", ts=P0 + dt.timedelta(days=1)),  # differing copy: repeated keys
        resp(5, bad, ticker="CCC", ts=P0 + dt.timedelta(days=2)),
        resp(6, '{"Note": "x"}', ticker="AAA", ts=P0 + dt.timedelta(days=3)),
        resp(7, GOOD, ticker="ZZZ", ts=P0 + dt.timedelta(days=4)),  # not requested
    ]
    r, w = responses_df(spark, rows), watchlist_df(spark)
    collapsed = P.collapse_redeliveries(P.typed_poll_entries(r, w))
    v = {x.batch_ts: x for x in P.poll_verdicts(collapsed, P.polls_of_requested(r, w)).collect()}
    assert len(v) == 4
    assert (v[P0].verdict, v[P0].bars) == ("accepted", 2)
    day1 = v[P0 + dt.timedelta(days=1)]
    assert (day1.verdict, day1.bars, list(day1.errors)) == ("rejected", 4, ["Repeated key (date, ticker): 2"])
    assert list(v[P0 + dt.timedelta(days=2)].errors) == ["Column 'Volume' contains negative values."]
    assert (v[P0 + dt.timedelta(days=3)].verdict, v[P0 + dt.timedelta(days=3)].bars) == ("empty", 0)
    keys = P.repeated_keys(collapsed).collect()
    assert sorted((k.ticker, k.date.isoformat(), k.occurrences) for k in keys) == [("BBB", "2025-01-06", 2), ("BBB", "2025-01-07", 2)]


def test_preview_shows_every_row_of_the_batch(spark):
    # Made-up polls: a re-delivery of the first response and a different second one.
    other = series_body([("2025-01-07", "1", "1", "1", "7.5", "5")])
    df = responses_df(spark, [resp(1, GOOD), resp(2, GOOD), resp(3, other)])
    rows = P.preview_batch(P.typed_poll_entries(df, watchlist_df(spark))).collect()
    assert sorted((str(r.Date), r.Close) for r in rows) == [("2025-01-06", 100.0), ("2025-01-07", 7.5), ("2025-01-07", 110.0)]


def test_a_final_newline_is_no_part_of_a_number(spark):
    body = series_body([("2025-01-07", "1", "1", "1", "1", "5\n")])
    assert [r.Volume for r in R.cast_bar_fields(responses_df(spark, [resp(1, body)])).collect()] == [None]
