"""Outages and waits on made-up changes, against hand-written rows and a plain sweep."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.plans import change_timing as R

START = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def _outages(spark, rows):
    data = [(c, t, int((START + a * MINUTE).timestamp() * 1000), START + b * MINUTE) for c, t, a, b in rows]
    found = R.outages(spark.createDataFrame(data, "connector string, topic string, committed long, timestamp timestamp"), 10)
    out = found.select("connector", *[((F.unix_millis(c) - int(START.timestamp() * 1000)) / 60_000).alias(c) for c in ("started", "ended")], "changes", "topics")
    return {(c, a, b, n, tuple(t)) for c, a, b, n, t in out.collect()}


def test_outages_by_hand(spark):
    rows = [("a", "y", 0, 20), ("a", "x", 20, 31), ("a", "x", 25, 35), ("a", "x", 31.5, 60), ("a", "x", 70, 81), ("b", "x", 5, 16)]
    # the third is exactly ten minutes late; stretches that touch are one
    assert _outages(spark, rows) == {("a", 0, 31, 2, ("x", "y")), ("a", 31.5, 60, 1, ("x",)), ("a", 70, 81, 1, ("x",)), ("b", 5, 16, 1, ("x",))}


def test_outages_as_a_sweep_finds_them(spark):
    draw = random.Random(1)
    rows = [("a", "t", s, s + draw.choice([1, 9, 11, 12, 30])) for s in (draw.randint(-500, 2000) for _ in range(150))]
    want = []
    for _, _, a, b in sorted(r for r in rows if r[3] - r[2] > 10):
        if want and a <= want[-1][1]:
            want[-1][1:] = max(b, want[-1][1]), want[-1][2] + 1
        else:
            want.append([a, b, 1])
    assert len(want) > 5 and _outages(spark, rows) == {("a", *w, ("t",)) for w in want}


def test_waits(spark):
    day = 86_400_000
    rows = [
        (1, "c", 0, 0, "No", "Daily"), (1, "u", 1, 2 * day, "Yes", "Weekly"), (1, "u", 2, 9 * day, "No", None),
        (2, "c", 3, 0, "No", "Daily"), (2, "d", 4, 3 * day - 1, None, None), (2, "c", 5, 4 * day, "Yes", "Daily"),
        (3, "r", 6, day, "No", "Daily"), (3, "u", 7, 6 * day, "Yes", "Daily"),
        (4, "c", 8, 0, "No", "Daily"),  # still waiting
        (5, "c", 9, 0, "Yes", "Daily"), (5, "u", 10, day, "No", "Daily"),  # did not begin with a wait
        (6, "c", 11, 5 * day, "No", None), (6, "u", 12, 4 * day, "Yes", None),  # committed out of order
        (7, "c", 13, 0, "No", "Daily"), (7, "u", 14, 10 * day, "Yes", "Daily"),  # not before the end
    ]
    df = spark.createDataFrame([(k, op, 0, *r) for k, op, *r in rows], "key_id long, op string, partition int, offset long, at long, sought string, frequency_of_use string")
    got = {tuple(r)[:4]: r.waiting for r in R.wait_curves(df, F.lit(10 * day)).collect()}
    assert got == {("Daily", 2, 5, 1): pytest.approx(0.8), ("Daily", 5, 3, 1): pytest.approx(0.8 * 2 / 3), (None, 0, 1, 1): 0.0}


@pytest.mark.parametrize("job", [R.capture_outages, R.treatment_wait_curves])
def test_given_records(spark, sf01, job):
    assert job(spark, sf01).count() > 1
