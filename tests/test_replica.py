"""A copy follows its source; only ranges and blocks that differ are replaced."""

import glob

import pytest

from tidewater.sinks.replica import Replica

SCHEMA = "id long, name string, other string, grade double"


def _table(spark, rows):
    return spark.createDataFrame(list(rows.values()), SCHEMA)


def test_only_differing_ranges_are_replaced(spark, tmp_path):
    copy = Replica(spark, str(tmp_path), "id", range_size=10, block_ranges=2)
    old = {i: (i, f"n{i}", None, float("nan") if i % 7 == 0 else i / 3) for i in range(-25, 60)}
    copy.store(_table(spark, old))
    with pytest.raises(FileExistsError):
        copy.store(_table(spark, old))
    new = dict(old)
    new[-21] = (-21, "n-21 ", None, old[-21][3])  # white space counts
    new[3] = (3, None, "n3", 1.0)  # a value that moves to another column
    del new[4]
    for i in range(40, 60):  # a whole block goes
        del new[i]
    new[100] = (100, None, None, None)
    source = _table(spark, new)
    assert not copy.equals(source)
    report = {tuple(r) for r in copy.sync(source).collect()}
    assert report == {(-30, 5, 5, 1), (0, 10, 9, 2), (40, 10, 0, 10), (50, 10, 0, 10), (100, 0, 1, 1)}
    assert sorted(p.rsplit("=", 1)[1] for p in glob.glob(f"{tmp_path}/rows/version=1/block=*")) == ["-40", "0", "100"]
    assert copy.equals(source)
    assert sorted(map(str, copy.read().collect())) == sorted(map(str, source.collect()))
    assert copy.sync(source).count() == 0
    assert copy.equals(source)


def test_a_run_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    copy = Replica(spark, str(tmp_path), "id", block_ranges=1)
    old, new = _table(spark, {1: (1, "a", "b", 0.0), 11: (11, "c", None, 2.0)}), _table(spark, {1: (1, "a", "x", 0.0)})
    copy.store(old)
    monkeypatch.setattr(copy, "_write", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        copy.sync(new)
    monkeypatch.undo()
    assert copy.equals(old)
    assert {tuple(r) for r in copy.sync(new).collect()} == {(0, 1, 1, 1), (10, 1, 0, 1)}
    assert copy.equals(new)
    empty = new.limit(0)
    assert copy.sync(empty).count() == 1 and copy.read().count() == 0 and copy.equals(empty)
