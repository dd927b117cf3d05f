"""Jobs over the captured education table (``education_snapshots``) and its pending inserts.

Captures are whole copies of a keyed table taken at ``snapshot_ts``; the
jobs store, append to, publish and diff them.  Each job takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changelog as C
from tidewater.operators import json_events as J
from tidewater.operators.encode import derived_schema, encode_framed
from tidewater.operators.generate import generate_education
from tidewater.operators.registry import Registry
from tidewater.session import work_dir
from tidewater.sinks import tables as K
from tidewater.sinks.topics import publish

ATTRS = [
    "full_name", "age", "education_level", "major", "year_started_education",
    "year_completed_education", "type_of_educational_institution", "average_grade",
]
ROW = ["id"] + ATTRS
TOPIC = "data_source.public.educational_data"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/education_snapshots.parquet")


def inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/education_inserts.parquet")


def capture_times(snaps: DataFrame) -> list[dt.datetime]:
    """Capture times, oldest first (one row per capture reaches the driver)."""
    return [r[0] for r in snaps.select("snapshot_ts").distinct().orderBy("snapshot_ts").collect()]


def capture(snaps: DataFrame, ts) -> DataFrame:
    return snaps.where(F.col("snapshot_ts") == F.lit(ts))


def latest_capture(snaps: DataFrame) -> DataFrame:
    return capture(snaps, capture_times(snaps)[-1])


def capture_on(snaps: DataFrame, day: str) -> DataFrame:
    """The capture taken on a UTC calendar day (YYYY-MM-DD)."""
    from tidewater.plans.topic_jobs import utc_day

    return snaps.where(utc_day(F.col("snapshot_ts")) == F.lit(day).cast("date"))


def source_struct(snapshot: bool, ts_ms):
    return F.struct(
        F.lit("data").alias("db"),
        F.lit("public").alias("schema"),
        F.lit("educational_data").alias("table"),
        F.lit("true" if snapshot else "false").alias("snapshot"),
        ts_ms.alias("ts_ms"),
    )


def capture_ms(col="snapshot_ts"):
    return F.unix_millis(F.col(col))


# ------------------------------------------------------------------ tables


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per capture, repeated rows counted."""
    return snapshots(spark, data_dir).groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("rows"))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n rows of the latest capture by id (a repeatable top-n)."""
    return latest_capture(snapshots(spark, data_dir)).orderBy("id").limit(n)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table read back whole: every row, stored names and types, nothing cast."""
    return spark.read.parquet(f"{data_dir}/education_snapshots.parquet")


def table_replace(spark: SparkSession, data_dir: str, namespace: str = "lake", table: str = "education") -> DataFrame:
    """Write each capture in turn to one table, each replacing the last; read the table back."""
    snaps = snapshots(spark, data_dir)
    root = work_dir(spark, "table-replace")
    full = None
    for ts in capture_times(snaps):
        full = K.table_replace(capture(snaps, ts), namespace, table, f"{root}/{namespace}.db/{table}")
    return spark.table(full)


def _stored_target(spark: SparkSession, data_dir: str, name: str) -> str:
    """Store the latest capture (without snapshot_ts) as a keyed table to append to."""
    root = work_dir(spark, name)
    target = latest_capture(snapshots(spark, data_dir)).select(*ROW)
    return K.table_replace(target, "lake", name, f"{root}/lake.db/{name}")


def education_inserts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending insert rows by column name, each taking the next id."""
    table = _stored_target(spark, data_dir, "education_inserts_append")
    K.append_with_ids(table, inserts(spark, data_dir))
    return spark.table(table)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows to a keyed table by column name, continuing its id sequence."""
    table = _stored_target(spark, data_dir, "table_append")
    K.append_with_ids(table, inserts(spark, data_dir))
    return spark.table(table)


def education_top_up(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Append n generated education rows to the current table, continuing its ids."""
    table = _stored_target(spark, data_dir, "education_top_up")
    K.append_with_ids(table, generate_education(spark, n, seed).orderBy("row").drop("row"))
    return spark.table(table)


# ------------------------------------------------------------------ events


def snapshot_event_frame(cap: DataFrame) -> DataFrame:
    return C.snapshot_events(cap, "id", ROW, source_struct(True, capture_ms()), capture_ms())


def change_event_frame(old: DataFrame, new: DataFrame) -> DataFrame:
    C.validate_unique_key(old, "id", "old capture")
    C.validate_unique_key(new, "id", "new capture")
    ts = F.lit(int(new.select(capture_ms().alias("m")).first()["m"]))
    return C.change_events(old, new, "id", ROW, source_struct(False, ts), ts)


def json_envelope_encode(spark: SparkSession, data_dir: str, schemas_enable: bool = False) -> DataFrame:
    """Snapshot events of the latest capture as JSON values, bare or wrapped with a schema."""
    ev = snapshot_event_frame(latest_capture(snapshots(spark, data_dir)))
    return ev.select(F.col("key_id").alias("id"), J.envelope_json(ev, schemas_enable).alias("value"))


def _json_records(ev: DataFrame, partitions: int, with_seq: bool = False) -> DataFrame:
    value = F.when(~F.col("tombstone"), J.envelope_json(ev)) if with_seq else J.envelope_json(ev)
    rows = ev.select(
        F.col("key_id").alias("id"),
        *(["op", "tombstone", "seq"] if with_seq else []),
        F.to_json(F.struct(F.col("key_id").alias("id"))).alias("key"),
        value.alias("value"),
    )
    order = ["id", "seq"] if with_seq else ["id"]
    return publish(rows, TOPIC, partitions, order)


def snapshot_publish(spark: SparkSession, data_dir: str, partitions: int = 3) -> DataFrame:
    """Every row of the latest capture published as an op 'r' JSON event, keyed by id."""
    ev = snapshot_event_frame(latest_capture(snapshots(spark, data_dir)))
    return _json_records(ev, partitions).select("id", "topic", "partition", "offset", "key", "value")


def diff_events(spark: SparkSession, data_dir: str, old_day="2026-09-15", new_day="2026-10-15") -> DataFrame:
    snaps = snapshots(spark, data_dir)
    return change_event_frame(capture_on(snaps, old_day), capture_on(snaps, new_day))


def snapshot_diff_publish(spark: SparkSession, data_dir: str, partitions: int = 3) -> DataFrame:
    """Inserts, updates and deletes between two captures as JSON events; each delete then a tombstone."""
    ev = C.with_tombstones(diff_events(spark, data_dir))
    recs = _json_records(ev, partitions, with_seq=True)
    return recs.select("id", "op", "tombstone", "topic", "partition", "offset", "key", "value")


def tombstones(spark: SparkSession, data_dir: str, on: bool = True) -> DataFrame:
    """The diff's change events, each delete followed by a tombstone for its key (unless off)."""
    ev = C.with_tombstones(diff_events(spark, data_dir), on)
    return ev.select("key_id", "seq", "op", "tombstone")


def cdc_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of consecutive captures: does snapshot(a) + diff(a, b), applied in order, give b?"""
    snaps = snapshots(spark, data_dir)
    times = capture_times(snaps)
    out = []
    for a_ts, b_ts in zip(times, times[1:]):
        a, b = capture(snaps, a_ts), capture(snaps, b_ts)
        snap = snapshot_event_frame(a).withColumn("__seq", F.lit(0))
        diff = change_event_frame(a, b).withColumn("__seq", F.lit(1)).persist()
        log = snap.unionByName(diff).select("key_id", "op", "after", F.col("__seq").alias("offset"), F.lit(0).alias("partition"))
        applied = C.apply_changes(log).select("after.*")
        expected = b.select(*ROW)
        equal = applied.exceptAll(expected).isEmpty() and expected.exceptAll(applied).isEmpty()
        out.append((a_ts, b_ts, diff.count(), equal))
        diff.unpersist()
    return spark.createDataFrame(out, "from_ts timestamp, to_ts timestamp, events bigint, equal boolean")


def topic_publish(spark: SparkSession, data_dir: str, topic: str = "education.rows", partitions: int = 3) -> DataFrame:
    """Latest capture published keyed by id (decimal text) with the row as JSON; offsets continue the topic."""
    cap = latest_capture(snapshots(spark, data_dir)).select(*ROW)
    rows = cap.select(
        "id",
        F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*ROW), {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )
    existing = spark.read.parquet(f"{data_dir}/topic_records.parquet")
    return publish(rows, topic, partitions, ["id"], existing=existing).select("id", "key", "value", "topic", "partition", "offset")


def avro_encode(spark: SparkSession, data_dir: str, schema_id: int = 1) -> DataFrame:
    """Latest capture as framed Avro values under a schema derived from the table (names made legal)."""
    cap = latest_capture(snapshots(spark, data_dir)).select(*ROW)
    schema = derived_schema(cap, ROW, "educational_data")
    legal = [f["name"] for f in json.loads(schema)["fields"]]
    rec = cap.select("id", F.struct(*[F.col(c).alias(n) for c, n in zip(ROW, legal)]).alias("__row"))
    return encode_framed(rec, "__row", schema, schema_id, "value").select("id", "value")


# Avro field names of the captured education table (column names made legal).
AVRO_EDU_FIELDS = [
    "id", "Full_Name", "Age", "Education_Level", "Major", "Year_Started_Education",
    "Year_Completed_Education", "Type_of_Educational_Institution", "Average_Grade",
]


def change_events_avro_publish(spark: SparkSession, data_dir: str, partitions: int = 12) -> DataFrame:
    """Snapshot plus diff of the education captures as framed Avro envelopes under the registered schemas.

    Values use the latest '<topic>-value' version, keys the latest
    '<topic>-key' version; tombstones follow deletes.  The records decode
    with the same readers the change topics use.
    """
    reg = Registry.load(spark.read.parquet(f"{data_dir}/schema_subjects.parquet"))
    _, vid, vschema = reg.latest(f"{TOPIC}-value")
    _, kid, kschema = reg.latest(f"{TOPIC}-key")
    snaps = snapshots(spark, data_dir)
    times = capture_times(snaps)
    first = snapshot_event_frame(capture(snaps, times[0])).withColumn("__stage", F.lit(0))
    later = [
        change_event_frame(capture(snaps, a), capture(snaps, b)).withColumn("__stage", F.lit(i + 1))
        for i, (a, b) in enumerate(zip(times, times[1:]))
    ]
    ev = first
    for e in later:
        ev = ev.unionByName(e)
    ev = C.with_tombstones(ev)

    def image(c):
        return F.when(F.col(c).isNotNull(), F.struct(
            *[F.col(c)[s].cast("int" if s in ("id", "age", "year_started_education", "year_completed_education") else
                               "string" if s not in ("average_grade",) else "double").alias(n)
              for s, n in zip(ROW, AVRO_EDU_FIELDS)]))

    src = F.struct(
        F.lit("2.7.3.Final").alias("version"), F.lit("postgresql").alias("connector"), F.lit("data_source").alias("name"),
        F.col("source.ts_ms").alias("ts_ms"), F.col("source.snapshot").alias("snapshot"), F.col("source.db").alias("db"),
        F.lit(None).cast("string").alias("sequence"), F.col("source.schema").alias("schema"),
        F.col("source.table").alias("table"), F.lit(None).cast("bigint").alias("txId"),
        F.lit(None).cast("bigint").alias("lsn"), F.lit(None).cast("bigint").alias("xmin"),
    )
    env = ev.select(
        F.col("key_id").alias("id"), "op", "tombstone", "seq", "__stage",
        F.struct(F.col("key_id").cast("int").alias("id")).alias("__key"),
        F.when(~F.col("tombstone"), F.struct(
            image("before").alias("before"), image("after").alias("after"), src.alias("source"),
            F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms"),
            F.lit(None).cast("struct<id:string,total_order:bigint,data_collection_order:bigint>").alias("transaction"),
        )).alias("__env"),
    )
    framed = encode_framed(encode_framed(env, "__env", vschema, vid, "value"), "__key", kschema, kid, "key")
    return publish(framed, TOPIC, partitions, ["__stage", "id", "seq"]).select(
        "id", "op", "tombstone", "key", "value", "topic", "partition", "offset"
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)

ROWS_PER_CAPTURE_SQL = """
SELECT snapshot_ts, count(*) AS rows FROM education_snapshots GROUP BY snapshot_ts
"""

FIRST_ROWS_OF_LATEST_CAPTURE_SQL = """
SELECT * FROM education_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM education_snapshots)
ORDER BY id LIMIT 5
"""

STORED_TABLE_SQL = """
SELECT * FROM education_snapshots
"""

LAST_WRITTEN_CAPTURE_SQL = """
SELECT * FROM education_snapshots
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM education_snapshots)
"""

DIFF_EVENTS_WITH_TOMBSTONES_SQL = """
WITH o AS (SELECT * EXCLUDE (snapshot_ts) FROM education_snapshots WHERE CAST(snapshot_ts AS DATE) = DATE '2026-09-15'),
     n AS (SELECT * EXCLUDE (snapshot_ts) FROM education_snapshots WHERE CAST(snapshot_ts AS DATE) = DATE '2026-10-15'),
     ev AS (
       SELECT coalesce(o.id, n.id) AS key_id,
              CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op
       FROM o FULL OUTER JOIN n ON o.id = n.id
       WHERE o.id IS NULL OR n.id IS NULL OR o IS DISTINCT FROM n)
SELECT key_id, 0 AS seq, op, false AS tombstone FROM ev
UNION ALL
SELECT key_id, 1 AS seq, NULL AS op, true AS tombstone FROM ev WHERE op = 'd'
"""
