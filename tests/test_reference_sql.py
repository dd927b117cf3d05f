"""Jobs that SQL can state exactly, checked against DuckDB over the same tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from tidewater.plans import education_copies, education_jobs, landing_jobs, topic_jobs
from tidewater.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "row_count": education_jobs.row_count,
    "preview": education_jobs.preview,
    "table_scan": education_jobs.table_scan,
    "table_replace": education_jobs.table_replace,
    "tombstones": education_jobs.tombstones,
    "education_csv_export": education_copies.education_csv_export,
    "replica_range_sync": education_copies.replica_range_sync,
    "topic_offsets_report": topic_jobs.topic_offsets_report,
    "split_wire_frame": topic_jobs.split_wire_frame,
    "redelivery_dedup": topic_jobs.redelivery_dedup,
    "key_change_counts": topic_jobs.key_change_counts,
    "schema_version_usage": topic_jobs.schema_version_usage,
    "topic_batch_scan": topic_jobs.topic_batch_scan,
    "route_by_topic": topic_jobs.route_by_topic,
    "table_name_from_path": landing_jobs.table_name_from_path,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, data):
    d = f"{data_root}/{data}" if data != "odd" else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(d):
        d = f"{data_root}/{data}"
    if not os.path.isdir(d):
        pytest.skip(f"no {data} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{d}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    got = JOBS[name](spark, d).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
