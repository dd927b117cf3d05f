"""Missing offsets are reported in time and once, whatever the batches, as a check of every offset finds them."""

import random

import pytest

from tidewater.streaming import gaps

ROW = "delivery long, topic string, partition int, offset long"


def _expected(rows, patience):
    """Every offset looked at by itself."""
    out, clock = {}, max(r[0] for r in rows)
    for log in {r[1:3] for r in rows}:
        came = {}
        for d, *at, o in rows:
            if tuple(at) == log:
                came[o] = min(d, came.get(o, d))
        run = None
        for o in range(max(came)):
            opened = min(d for other, d in came.items() if other > o)
            closed = came.get(o)
            if opened + patience <= clock and (closed is None or closed > opened + patience):
                if run and run[1] == o - 1 and run[2:] == [opened, closed]:
                    run[1] = o
                else:
                    run = [o, o, opened, closed]
                    out.setdefault(log, []).append(run)
    return {(*log, *run) for log, runs in out.items() for run in runs}


def _run(spark, root, rows, cuts, patience):
    edges = [0, *cuts, 1 << 40]
    for a, b in zip(edges, edges[1:]):
        part = [r for r in rows if a <= r[0] < b]
        spark.createDataFrame(part, ROW).coalesce(1).write.mode("append").parquet(f"{root}/in")
        gaps.watch_gaps(spark, spark.readStream.schema(ROW).parquet(f"{root}/in"), f"{root}/out", patience)


@pytest.mark.parametrize("cuts", [(), (4, 5, 9)])
def test_batches_do_not_change_what_is_reported(spark, tmp_path, monkeypatch, cuts):
    monkeypatch.setattr(gaps, "BLOCK", 8)
    draw = random.Random(5)
    rows = []
    for delivery in range(1, 13):
        for partition in (0, 1):
            for _ in range(draw.choice([0, 1, 2])):
                start = max(0, delivery * 6 + draw.randint(-40, 8))
                rows += [(delivery, "t", partition, o) for o in range(start, start + draw.randint(1, 7))]
    rows += rows[:9]
    want = _expected(rows, 2)
    assert len(want) > 5 and any(r[-1] for r in want) and any(r[-1] is None for r in want)
    _run(spark, str(tmp_path), rows, cuts, 2)
    assert {tuple(r) for r in gaps.read_gaps(spark, f"{tmp_path}/out").collect()} == want


def test_a_gap_is_reported_when_its_patience_ends_and_closed_later(spark, tmp_path):
    def after(*rows):
        _run(spark, str(tmp_path), rows, (), 3)
        return [tuple(r)[2:] for r in gaps.read_gaps(spark, f"{tmp_path}/out").orderBy("first_offset").collect()]

    assert after((1, "t", 0, 0), (1, "t", 0, 5)) == []
    assert after((3, "t", 0, 1)) == []  # in time
    assert after((4, "other", 0, 0)) == [(2, 4, 1, None)]
    assert after((6, "t", 0, 3), (6, "t", 0, 5)) == [(2, 2, 1, None), (3, 3, 1, 6), (4, 4, 1, None)]
    assert spark.read.parquet(f"{tmp_path}/out/reported").count() == 1
