"""Damaged and repeated input: the good records still arrive, once, and the bad ones are told apart."""

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F
from tidewater.plans import landing_jobs, topic_jobs
from tidewater.streaming import state


def _listing(spark, contents):
    rows = [(path, body, len(body)) for path, body in contents.items()]
    df = spark.createDataFrame(rows, "path string, content binary, length long")
    return df.withColumn("modificationTime", F.lit("2026-01-01").cast("timestamp"))


def _zip(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in members.items():
            z.writestr(name.replace("_", "."), body)
    return out.getvalue()


def test_csv_scan_raises_on_a_long_row(spark, tmp_path):
    _listing(spark, {"/x.csv": b"a\n1,2\n"}).write.parquet(f"{tmp_path}/landing_files.parquet")
    with pytest.raises(Exception, match="more fields"):
        landing_jobs.csv_scan(spark, str(tmp_path)).collect()
    assert landing_jobs.csv_scan_dropping_long_rows(spark, str(tmp_path)).collect() == []


def test_changes_without_a_key(spark, tmp_path):
    rows = [("t", 0, 1, 7, "c", False), ("t", 0, 2, 7, "u", False), ("t", 0, 3, 8, "r", False), ("t", 0, 4, 8, "d", False),
            ("t", 0, 5, 8, None, True), ("t", 0, 6, None, "c", False)]
    changes = spark.createDataFrame(rows, "topic string, partition int, offset long, key_id long, op string, tombstone boolean")
    got = topic_jobs.summarise_changes(changes).first().asDict()
    assert got == {"topic": "t", "snapshots": 1, "inserts": 2, "updates": 1, "deletes": 1, "tombstones": 1, "keys": 2, "live": 1}
    state.merge_state_batch(spark, changes, f"{tmp_path}/state", 0, ["op", "partition", "offset"])
    assert [(r.key_id, r.offset) for r in state.read_state(spark, f"{tmp_path}/state").collect()] == [(7, 2)]
