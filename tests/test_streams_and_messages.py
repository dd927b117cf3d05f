"""Messages shown as text, bucketed state, and live totals, with expected rows written by hand or computed in one go."""

import glob
import json
import os

import pytest
from tidewater.streaming import state, totals


CHANGE = "topic string, partition int, offset long, key_id long, op string, after string"


def test_one_key_touches_one_bucket(spark, tmp_path):
    path, carry = f"{tmp_path}/state", ["op", "after", "partition", "offset"]

    def batch(k, *rows):
        changes = spark.createDataFrame([("t", 0, *r) for r in rows], CHANGE)
        return state.merge_state_batch(spark, changes, path, k, carry)

    batch(0, *[(i, i, "c", f"a{i}") for i in range(40)])
    assert len(glob.glob(f"{path}/version=0/bucket=*")) > 5
    changed = batch(1, (50, 3, "u", "b3")).where("key_id = 3").first()
    assert (changed.old.after, changed.new.after) == ("a3", "b3")
    assert len(glob.glob(f"{path}/version=1/bucket=*")) == 1
    batch(2, (60, 3, "d", None))
    batch(3, (55, 3, "u", "late"))  # older than the delete
    batch(3, (55, 3, "u", "late"))  # replayed
    assert batch(4, (70, None, "c", "nobody")) is None
    live = {r.key_id: r.after for r in state.read_state(spark, path).collect()}
    assert live == {i: f"a{i}" for i in range(40) if i != 3}
