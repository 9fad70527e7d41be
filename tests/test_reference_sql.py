"""Each job with a reference SQL statement returns the rows DuckDB returns."""

from __future__ import annotations

import duckdb
import pytest

from barsmith import jobs
from barsmith.sql import oracle_statements
from tests.compare import assert_same_rows

TABLES = ["bars", "responses", "watchlist", "replay_lines", "metrics_snapshots"]
STATEMENTS = {name: sql for name, sql in oracle_statements().items() if hasattr(jobs, name)}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck(folder, STATEMENTS[name])
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    assert_same_rows(got, want)
