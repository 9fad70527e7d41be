"""Removing superseded snapshots of a table."""

from __future__ import annotations

import pytest

from barsmith.sources.snapshots import SnapshotTable


def test_expire_keeps_the_newest_finished_snapshot(spark, tmp_path):
    earlier = SnapshotTable(spark, str(tmp_path / "t"))
    earlier.write(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path / "t"))
    for n in (2, 3, 4):
        table.write(spark.range(n))
    (tmp_path / "t" / "version-00000005").mkdir()  # a made-up write that never finished
    assert table.expire(keep=2) == [2]
    assert table.expire() == [3] and table.expire() == []
    assert table.versions() == [1, 4] and table.read().count() == 4  # version 1 is another run's
    with pytest.raises(ValueError):
        table.expire(keep=0)
