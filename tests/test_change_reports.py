"""Change-log reports on small made-up records, with the expected rows written by hand."""

import datetime as dt
import json

import pytest

from tidewater.operators.decode import decode_with_schema
from tidewater.plans import change_reports as R

SCHEMA = '{"type": "record", "name": "r", "fields": [{"name": "n", "type": "int"}]}'


def test_one_schema_decodes_any_header_and_marks_or_fails(spark):
    good, foreign = b"\0\0\0\0\1\x04", b"\7\7\7\7\7\x06"
    rows = [(1, good), (2, foreign), (3, good + b"\0"), (4, b"\0"), (5, b"")]
    df = spark.createDataFrame(rows, "i int, value binary")
    got = {r.i: (r.ok, r.event and r.event.n) for r in decode_with_schema(df, SCHEMA, "PERMISSIVE").collect()}
    assert got == {1: (True, 2), 2: (True, 3), 3: (False, None), 4: (False, None), 5: (False, None)}
    assert decode_with_schema(df.where("i < 3"), SCHEMA).count() == 2
    with pytest.raises(Exception, match="does not decode"):
        decode_with_schema(df, SCHEMA).count()


def test_state_by_day_holds_between_changes_and_ignores_late_old_ones(spark):
    day = dt.date
    rows = [
        (1, "r", 0, 1, day(2026, 8, 1), "BSc", 2.0),  # before the first day
        (1, "d", 0, 5, day(2026, 9, 3), None, None),
        (2, "c", 0, 4, day(2026, 9, 1), "BSc", 4.0),
        (2, "u", 0, 3, day(2026, 9, 2), "MSc", 1.0),  # timed later, but older in the log
        (3, "c", 0, 6, day(2026, 9, 2), None, None),
        (4, "c", 0, 7, day(2026, 9, 4), "BSc", 9.0),  # after the last day
    ]
    df = spark.createDataFrame(
        rows, "key_id int, op string, partition int, offset long, day date, education_level string, grade double"
    )
    got = {(r.day.day, r.education_level): (r.learners, r.mean_grade) for r in R.state_by_day(df, "2026-09-01", "2026-09-03").collect()}
    assert got == {
        (1, "BSc"): (2, 3.0), (2, "BSc"): (2, 3.0), (2, None): (1, None), (3, "BSc"): (1, 4.0), (3, None): (1, None),
    }


def test_lost_changes_are_found_by_their_old_images(spark):
    a, b, c = {"id": 1, "note": "a"}, {"id": 1, "note": "b"}, {"id": 1, "note": "B"}

    def event(offset, op, before, after, key=1, **style):
        value = json.dumps({"before": before, "after": after, "op": op}, **style)
        return ("t", 0, offset, json.dumps({"id": key}).encode(), value.encode())

    first = event(0, "c", None, a)
    rows = [
        first, first, (*first[:2], 1, *first[3:]),  # a copy, and a redelivery
        event(2, "u", dict(reversed(a.items())), b, indent=2),  # other member order and spacing
        event(3, "u", c, a),  # differs in case from what the log left
        event(4, "d", a, None),
        event(5, "u", a, b),
        event(6, "c", None, c),
        event(7, "d", a, None, key=2),
        ("t", 0, 8, b'{"id": 1}', None), ("t", 0, 9, b'{"id": 1}', b"{"), ("t", 0, 10, None, first[4]),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    got = {tuple(r) for r in R.lost_changes(df).collect()}
    assert got == {
        (0, 3, 1, "u", "differs", 2), (0, 5, 1, "u", "row_missing", 4),
        (0, 6, 1, "c", "row_unexpected", 5), (0, 7, 2, "d", "row_missing", None),
    }
