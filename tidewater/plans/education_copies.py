"""Copies of the education table elsewhere: one CSV file of it, and a replica brought up to date.

Each job takes ``(spark, data_dir)`` and reads ``education_snapshots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.csv_text import NULL_TOKENS
from tidewater.plans import education_jobs as E
from tidewater.session import work_dir
from tidewater.sinks.csv_file import write_csv_file
from tidewater.sinks.replica import Replica
from tidewater.sources.large_csv import read_large_csv


def education_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all captures as one CSV file and load it back; null tokens come back as null."""
    captures = E.snapshots(spark, data_dir)
    return read_large_csv(spark, write_csv_file(captures, f"{work_dir(spark, 'education-export')}/csv"), captures.schema)


def replica_range_sync(spark: SparkSession, data_dir: str, range_size: int = 10) -> DataFrame:
    """Store the second latest capture as a copy, bring it to the latest one, and report the ranges that differed."""
    captures = E.snapshots(spark, data_dir)
    old, new = E.capture_times(captures)[-2:]
    copy = Replica(spark, work_dir(spark, "education-replica"), "id", range_size)
    copy.store(E.capture(captures, old).select(*E.ROW))
    source = E.capture(captures, new).select(*E.ROW)
    report = copy.sync(source)
    if not copy.equals(source):
        raise RuntimeError("the copy differs from its source after the run")
    return report


# ------------------------------------------------------------------ reference SQL (DuckDB)

CAPTURES_WITHOUT_NULL_TOKENS_SQL = f"""
SELECT * REPLACE (
    CASE WHEN full_name NOT IN {NULL_TOKENS} THEN full_name END AS full_name,
    CASE WHEN education_level NOT IN {NULL_TOKENS} THEN education_level END AS education_level,
    CASE WHEN major NOT IN {NULL_TOKENS} THEN major END AS major,
    CASE WHEN type_of_educational_institution NOT IN {NULL_TOKENS} THEN type_of_educational_institution END
        AS type_of_educational_institution,
    CASE WHEN NOT isnan(average_grade) THEN average_grade END AS average_grade)
FROM education_snapshots
"""

DIFFERING_RANGES_SQL = """
WITH t AS (SELECT DISTINCT snapshot_ts FROM education_snapshots ORDER BY 1 DESC LIMIT 2),
     o AS (SELECT * EXCLUDE (snapshot_ts) FROM education_snapshots WHERE snapshot_ts = (SELECT min(snapshot_ts) FROM t)),
     n AS (SELECT * EXCLUDE (snapshot_ts) FROM education_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM t)),
     b AS (SELECT CAST(floor(coalesce(o.id, n.id) / 10.0) AS BIGINT) * 10 AS range_start, o.id AS old_id, n.id AS new_id,
                  o.id IS NULL OR n.id IS NULL OR o IS DISTINCT FROM n AS differs
           FROM o FULL OUTER JOIN n ON o.id = n.id)
SELECT range_start, count(old_id) AS old_rows, count(new_id) AS new_rows, count(*) FILTER (WHERE differs) AS differing
FROM b GROUP BY range_start HAVING count(*) FILTER (WHERE differs) > 0
"""
