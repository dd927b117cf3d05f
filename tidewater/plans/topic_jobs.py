"""Jobs over a topic record log and its schema registry.

Tables read: ``<data_dir>/topic_records.parquet`` (Kafka-shaped records) and
``<data_dir>/schema_subjects.parquet`` (the registry).  Each job takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import wire
from tidewater.operators import changelog as C
from tidewater.operators import json_events as J
from tidewater.operators.decode import AvroColumn, decode_framed, decode_topic
from tidewater.operators.messages import show_messages
from tidewater.operators.registry import Registry, latest_versions
from tidewater.sources import topics as S

PREFIX = "data_source.public."
AVRO_CHANGE_TOPICS = (
    "data_source.public.educational_data",
    "data_source.public.addiction_data",
    "data_source.public.investment_data",
)
USERS_TOPIC = "users.avro"
CUSTOMERS_TOPIC = "debezium.public.customers"
SLEEP_TOPIC = "pg.public.kaggle_sleep_survey"
JSON_CHANGE_TOPICS = (CUSTOMERS_TOPIC, SLEEP_TOPIC)
AVRO_TOPICS = AVRO_CHANGE_TOPICS + (USERS_TOPIC,)

CUSTOMER_ROW = J.CUSTOMER_ROW
SLEEP_ROW = J.SLEEP_ROW
exact_decimal = J.exact_decimal


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_records(spark, f"{data_dir}/topic_records.parquet")


def registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/schema_subjects.parquet")


def registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry.load(registry_table(spark, data_dir))


def utc_day(ts) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_of_millis(ms) -> F.Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


# ------------------------------------------------------------------ raw log


def split_wire_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magic byte, schema id and body of every record value (copies kept)."""
    recs = records(spark, data_dir).where(F.col("value").isNotNull())
    return recs.select(
        "topic",
        "partition",
        "offset",
        wire.magic_byte("value").alias("magic"),
        wire.schema_id("value").alias("schema_id"),
        wire.body("value").alias("body"),
        wire.framed("value").alias("framed"),
    )


def topic_batch_scan(
    spark: SparkSession, data_dir: str, topic: str = USERS_TOPIC, start_offset=None, end_offset=None
) -> DataFrame:
    """One topic from the start (or between offsets) with keys as text."""
    return S.topic_batch_scan(records(spark, data_dir), topic, start_offset, end_offset)


def topic_messages_decoded(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Every record of a topic, or of all, with its key and value as text, whatever their encoding."""
    found = records(spark, data_dir)
    if topic is not None:
        found = found.where(F.col("topic") == topic)
    slim = S.distinct_records(found.select(*S.POSITION, "key", "value"))
    return show_messages(slim, registry(spark, data_dir))


def route_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record tagged with the table route whose topic it matches exactly."""
    routes = {t.rsplit(".", 1)[1]: t for t in AVRO_CHANGE_TOPICS}
    return S.route_by_topic(records(spark, data_dir), routes)


def topic_offsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, gaps, tombstones, first and last record time."""
    slim = records(spark, data_dir).select(*S.POSITION, "timestamp", F.col("value").isNull().alias("tombstone"))
    d = S.distinct_records(slim)
    return (
        d.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count_if("tombstone").alias("tombstones"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .select(
            "topic", "partition", "records", "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
            "tombstones", "first_ts", "last_ts",
        )
    )


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each message's first position; count the input rows each kept record stands for.

    Messages are compared on (topic, partition, key, value); the value enters
    the shuffle as its SHA-256 and length, not its bytes.
    """
    slim = records(spark, data_dir).select(
        *S.POSITION, "key", F.sha2(F.col("value"), 256).alias("h"), F.octet_length("value").alias("n")
    )
    per_pos = slim.groupBy(*S.POSITION).agg(
        F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in ("key", "h", "n")]
    )
    tombs = per_pos.where(F.col("h").isNull()).select(
        "topic", "partition", "offset", F.col("rows").alias("copies")
    )
    msgs = (
        per_pos.where(F.col("h").isNotNull())
        .groupBy("topic", "partition", "key", "h", "n")
        .agg(F.min("offset").alias("offset"), F.sum("rows").alias("copies"))
        .select("topic", "partition", "offset", "copies")
    )
    return msgs.unionByName(tombs).withColumn("copies", F.col("copies").cast("bigint"))


def key_change_counts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per topic, the k keys with the most records, with their share of the topic."""
    d = S.distinct_records(records(spark, data_dir).where(F.col("value").isNotNull()).select(*S.POSITION, "key"))
    per_key = d.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    top = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("total"))
    return top.join(F.broadcast(totals), "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        F.upper(F.hex("key")).alias("key_hex"),
        "records",
        (F.col("records") / F.col("total")).alias("share"),
    )


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed records per topic, schema id and UTC day, with the registered version of the id."""
    slim = records(spark, data_dir).where(wire.framed("value")).select(
        *S.POSITION, "timestamp", wire.schema_id("value").alias("schema_id")
    )
    usage = S.distinct_records(slim).groupBy(
        "topic", "schema_id", utc_day(F.col("timestamp")).alias("day")
    ).agg(F.count(F.lit(1)).alias("records"))
    reg = registry_table(spark, data_dir).groupBy("subject", "schema_id").agg(F.min("version").alias("version"))
    # the registry is a metadata table: broadcast it
    joined = usage.join(
        F.broadcast(reg),
        (F.concat(usage["topic"], F.lit("-value")) == reg["subject"]) & (usage["schema_id"] == reg["schema_id"]),
        "left",
    )
    return joined.select("topic", usage["schema_id"], "day", "records", F.col("version").cast("int").alias("version"))


def schema_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's latest value schema, the schema ids its headers use, and unregistered ones."""
    recs = records(spark, data_dir)
    reg_df = registry_table(spark, data_dir)
    topics = recs.select("topic").distinct()
    seen = (
        recs.where(wire.framed("value"))
        .select("topic", wire.schema_id("value").alias("sid"))
        .distinct()
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list("sid")).alias("ids_seen"))
    )
    registered = F.array(*[F.lit(i) for i in sorted(Registry.load(reg_df).by_id)]).cast("array<int>")
    latest = latest_versions(reg_df)
    out = topics.join(seen, "topic", "left").join(
        F.broadcast(latest), F.concat(F.col("topic"), F.lit("-value")) == latest["subject"], "left"
    )
    ids = F.coalesce(F.col("ids_seen"), F.array().cast("array<int>"))
    return out.select(
        "topic",
        F.col("version").cast("int").alias("latest_version"),
        F.col("schema_id").cast("int").alias("latest_id"),
        F.col("schema").alias("latest_schema"),
        ids.alias("ids_seen"),
        F.array_except(ids, registered).alias("unregistered"),
    )


# ------------------------------------------------------------------ decoding


def decoded_avro_topic(spark: SparkSession, data_dir: str, topic: str, reg: Registry | None = None) -> DataFrame:
    """Distinct records of one Avro topic, value and key decoded by header id."""
    reg = reg or registry(spark, data_dir)
    recs = S.distinct_records(records(spark, data_dir).where(F.col("topic") == topic))
    return decode_topic(recs, reg, topic)


def avro_change_frame(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return C.avro_changes(decoded_avro_topic(spark, data_dir, topic))


def poison_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose values cannot be decoded, with the reason and the value unchanged."""
    reg = registry(spark, data_dir)
    d = S.distinct_records(records(spark, data_dir)).where(F.col("value").isNotNull())
    avro_part = decode_framed(
        d.where(F.col("topic").isin(*AVRO_TOPICS)).select("topic", "partition", "offset", "value"),
        reg,
        [AvroColumn("value", "__decoded", "reason", _any_struct())],
    ).where(F.col("reason").isNotNull())
    json_part = J.parse_envelopes(
        d.where(F.col("topic").isin(*JSON_CHANGE_TOPICS)).select("topic", "partition", "offset", "value")
    ).where(~F.col("json_ok") | F.col("env.op").isNull())
    return avro_part.select("topic", "partition", "offset", "reason", "value").unionByName(
        json_part.select("topic", "partition", "offset", F.lit("bad_json").alias("reason"), "value")
    )


def _any_struct():
    from pyspark.sql import types as T

    return T.StructType([T.StructField("__unused", T.StringType())])


def user_signups_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user sign-up topic from its start, each value decoded with the schema its header names."""
    d = decoded_avro_topic(spark, data_dir, USERS_TOPIC)
    ok = F.col("event_error").isNull() & F.col("value").isNotNull()
    return d.select(
        "topic",
        "partition",
        "offset",
        F.decode(F.col("key"), "UTF-8").alias("key_text"),
        F.when(wire.framed("value"), wire.schema_id("value")).alias("schema_id"),
        ok.alias("ok"),
        F.when(ok, F.col("event.id")).alias("id"),
        F.when(ok, F.col("event.email")).alias("email"),
        F.when(ok, F.col("event.full_name")).alias("full_name"),
        F.when(ok, F.col("event.signup_ts")).alias("signup_ts"),
    )


EDU_FIELDS = [
    "id", "Full_Name", "Age", "Education_Level", "Major", "Year_Started_Education",
    "Year_Completed_Education", "Type_of_Educational_Institution", "Average_Grade", "Email",
]


def after_image(spark: SparkSession, data_dir: str, deletes: str = "drop") -> DataFrame:
    """Education after-images of every valid record, with a policy for deletes and tombstones."""
    ch = C.after_image(avro_change_frame(spark, data_dir, AVRO_CHANGE_TOPICS[0]), deletes)
    return ch.select(*[F.col("after")[f].alias(f) for f in EDU_FIELDS], "op", "partition", "offset")


ADDICTION_FIELDS = [
    "id", "Full_Name", "Age", "State", "Frequency_of_Use", "Years_Using", "Tried_Quitting",
    "Treatment_Sought", "Employment_Status", "Education_Level", "Family_History_of_Addiction",
]


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the addiction table after applying its change log in log order."""
    live = C.apply_changes(avro_change_frame(spark, data_dir, AVRO_CHANGE_TOPICS[1]))
    return live.select(*[F.col("after")[f].alias(f) for f in ADDICTION_FIELDS])


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid education change, deletes included, numbered per key in log order."""
    ch = avro_change_frame(spark, data_dir, AVRO_CHANGE_TOPICS[0]).where(~F.col("tombstone"))
    ch = ch.select(
        F.col("key_id").cast("int").alias("key_id"),
        "op",
        "partition",
        "offset",
        F.timestamp_millis(F.col("source.ts_ms")).alias("source_ts"),
        F.col("after.Average_Grade").alias("grade"),
    )
    h = C.history(ch, "key_id")
    return h.select(
        F.col("key_id").alias("id"), F.col("version").cast("int").alias("version"), "op", "partition",
        "offset", "source_ts", "grade", "current",
    )


# Fields every change envelope carries, whatever its table: decoding all
# change topics into this one shape lets one scan and one decode pass serve
# reports over every topic (extra fields of each topic's schema are skipped).
ENVELOPE_HEADER = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", T.StructType([
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
])
KEY_ID = T.StructType([T.StructField("id", T.LongType())])


def _all_change_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change topic's records (one scan, one dedup) with key, op, source and tombstone flag."""
    reg = registry(spark, data_dir)
    d = S.distinct_records(
        records(spark, data_dir)
        .where(F.col("topic").isin(*AVRO_CHANGE_TOPICS, *JSON_CHANGE_TOPICS))
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )
    avro_part = decode_framed(
        d.where(F.col("topic").isin(*AVRO_CHANGE_TOPICS)),
        reg,
        [AvroColumn("value", "event", "event_error", ENVELOPE_HEADER), AvroColumn("key", "key_struct", "key_error", KEY_ID)],
    ).where(F.col("event_error").isNull())
    avro_rows = avro_part.select(
        "topic", "partition", "offset", "timestamp", F.col("key_struct.id").alias("key_id"),
        F.col("event.op").alias("op"), F.col("event.source").alias("source"), F.col("event.ts_ms").alias("ts_ms"),
        F.col("value").isNull().alias("tombstone"),
    )
    js = J.parse_envelopes(d.where(F.col("topic").isin(*JSON_CHANGE_TOPICS)))
    json_rows = js.where(F.col("json_ok").isNull() | (F.col("json_ok") & F.col("env.op").isNotNull())).select(
        "topic", "partition", "offset", "timestamp", J.json_key_id("key").alias("key_id"),
        F.col("env.op").alias("op"),
        F.struct(F.col("env.source.schema").alias("schema"), F.col("env.source.table").alias("table"),
                 F.col("env.source.ts_ms").alias("ts_ms")).alias("source"),
        F.col("env.ts_ms").alias("ts_ms"), F.col("value").isNull().alias("tombstone"),
    )
    return avro_rows.unionByName(json_rows)


def changelog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change topic: events by operation, tombstones, distinct keys and keys still live."""
    return summarise_changes(_all_change_frames(spark, data_dir))


def summarise_changes(changes: DataFrame) -> DataFrame:
    """Count a change frame's events and keys per topic.

    Events are first counted per key, so one pass serves all columns.  An event
    without a key counts as an event, but neither as a key nor as a live one.
    """
    counted = {
        "snapshots": F.col("op") == "r",
        "inserts": F.col("op") == "c",
        "updates": F.col("op") == "u",
        "deletes": F.col("op") == "d",
        "tombstones": F.col("tombstone"),
    }
    per_key = changes.groupBy("topic", "key_id").agg(
        *[F.count_if(c).alias(name) for name, c in counted.items()],
        F.max_by(F.col("op"), C.log_position()).alias("last_op"),
    )
    has_key = F.col("key_id").isNotNull()
    return per_key.groupBy("topic").agg(
        *[F.sum(name).alias(name) for name in counted],
        F.count("key_id").alias("keys"),
        F.count_if(has_key & F.col("last_op").isin(*C.LIVE_OPS)).alias("live"),
    )


def capture_lag_report(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic and UTC day of commit: how far record time trails the source commit time."""
    ch = _all_change_frames(spark, data_dir).where(~F.col("tombstone") & F.col("source.ts_ms").isNotNull())
    lag = (F.unix_millis(F.col("timestamp")) - F.col("source.ts_ms")).alias("lag_ms")
    per = ch.select("topic", utc_day_of_millis(F.col("source.ts_ms")).alias("day"), lag)
    return per.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.percentile_approx("lag_ms", 0.5, accuracy).cast("bigint").alias("p50_lag_ms"),
        F.percentile_approx("lag_ms", 0.99, accuracy).cast("bigint").alias("p99_lag_ms"),
    )


def capture_filter(
    spark: SparkSession,
    data_dir: str,
    schema_include: str = "public",
    table_include: str = "public.educational_data, public.addiction_data, public.investment_data",
    prefix: str = "data_source",
) -> DataFrame:
    """Change events of tables matching the include lists, with the topic each is named to."""
    ch = _all_change_frames(spark, data_dir).where(~F.col("tombstone"))
    s_pats = [p.strip() for p in schema_include.split(",") if p.strip()]
    t_pats = [p.strip() for p in table_include.split(",") if p.strip()]
    schema = F.col("source.schema")
    qualified = F.concat_ws(".", F.col("source.schema"), F.col("source.table"))

    def any_full_match(c, pats):
        cond = F.lit(False)
        for p in pats:
            cond = cond | c.rlike(f"^(?:{p})$")
        return cond

    kept = ch.where(any_full_match(schema, s_pats) & any_full_match(qualified, t_pats))
    return kept.select(
        "topic", "partition", "offset",
        F.col("source.schema").alias("source_schema"),
        F.col("source.table").alias("source_table"),
        F.concat_ws(".", F.lit(prefix), F.col("source.schema"), F.col("source.table")).alias("target_topic"),
    )


# ------------------------------------------------------------------ JSON topics


def json_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON change events (bare or wrapped) as typed change-event rows with images as JSON text."""
    recs = S.distinct_records(records(spark, data_dir).where(F.col("topic").isin(*JSON_CHANGE_TOPICS)))
    p = J.parse_envelopes(recs)
    return p.select(
        "topic", "partition", "offset",
        J.json_key_id("key").alias("key_id"),
        F.col("env.op").alias("op"),
        F.col("env.ts_ms").alias("ts_ms"),
        F.col("env.source.table").alias("source_table"),
        F.col("env.source.lsn").alias("source_lsn"),
        F.col("env.before").alias("before"),
        F.col("env.after").alias("after"),
    )


def decimal_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep-hours decimals carried as exact text, read back as decimal(4,1)."""
    recs = S.distinct_records(records(spark, data_dir).where(F.col("topic") == SLEEP_TOPIC)).where(
        F.col("value").isNotNull()
    )
    p = J.parse_envelopes(recs).where(F.col("json_ok") & F.col("env.after").isNotNull())
    text = F.get_json_object(F.col("env.after"), "$.sleep_hours")
    return p.select("partition", "offset", text.alias("sleep_hours_text")).select(
        "partition", "offset", "sleep_hours_text", exact_decimal(F.col("sleep_hours_text")).alias("sleep_hours")
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)

OFFSETS_PER_PARTITION_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM d GROUP BY topic, "partition"
"""

WIRE_FRAME_PARTS_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 1 THEN ('0x' || substr(hex(value), 1, 2))::INTEGER END AS magic,
       CASE WHEN octet_length(value) >= 5 THEN
         (CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648
               THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296
               ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END)::INTEGER END AS schema_id,
       CASE WHEN octet_length(value) >= 5 THEN unhex(substr(hex(value), 11)) END AS body,
       coalesce(octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00', false) AS framed
FROM topic_records WHERE value IS NOT NULL
"""

FIRST_POSITION_PER_MESSAGE_SQL = """
WITH p AS (
  SELECT topic, "partition", "offset", count(*) AS n, any_value(key) AS key, any_value(value) AS value
  FROM topic_records GROUP BY topic, "partition", "offset")
SELECT topic, "partition", min("offset") AS "offset", sum(n)::BIGINT AS copies
FROM p WHERE value IS NOT NULL GROUP BY topic, "partition", key, value
UNION ALL
SELECT topic, "partition", "offset", n AS copies FROM p WHERE value IS NULL
"""

TOP_KEYS_PER_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE value IS NOT NULL),
     k AS (SELECT topic, key, count(*) AS records FROM d GROUP BY topic, key),
     t AS (SELECT topic, count(*) AS total FROM d GROUP BY topic),
     r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT r.topic, r.rank::INTEGER AS rank, upper(hex(r.key)) AS key_hex, r.records, r.records / t.total AS share
FROM r JOIN t USING (topic) WHERE r.rank <= 10
"""

SCHEMA_IDS_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records
           WHERE octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'),
     u AS (SELECT topic,
                  (CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648
                        THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296
                        ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END)::INTEGER AS schema_id,
                  CAST(timezone('UTC', "timestamp") AS DATE) AS day
           FROM d)
SELECT u.topic, u.schema_id, u.day, count(*) AS records, min(s.version)::INTEGER AS version
FROM u LEFT JOIN schema_subjects s ON s.subject = u.topic || '-value' AND s.schema_id = u.schema_id
GROUP BY u.topic, u.schema_id, u.day
"""

USER_TOPIC_WITH_TEXT_KEYS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       decode(key) AS key_text, value, "timestamp"
FROM topic_records WHERE topic = 'users.avro'
"""

ROUTED_RECORDS_SQL = """
SELECT regexp_extract(topic, '[^.]*$') AS route, key, value, topic, "partition", "offset", "timestamp"
FROM topic_records
WHERE topic IN ('data_source.public.educational_data', 'data_source.public.addiction_data',
                'data_source.public.investment_data')
"""


# ------------------------------------------------------------------ publishing and registration


def user_signups_publish(
    spark: SparkSession, data_dir: str, n: int = 5, seed: int = 0, start_ms: int = 1_796_083_200_000,
    partitions: int = 6,
) -> DataFrame:
    """Generate n sign-ups, encode them as framed Avro under the latest user schema, publish keyed by id."""
    from tidewater.operators.encode import encode_framed
    from tidewater.operators.generate import generate_users
    from tidewater.sinks.topics import publish

    reg = registry(spark, data_dir)
    _, sid, schema = reg.latest(f"{USERS_TOPIC}-value")
    users = generate_users(spark, n, seed, start_ms)
    rec = users.select("row", "id", "email", "full_name", "signup_ts",
                       F.struct("id", "email", "full_name", "signup_ts").alias("__u"))
    framed = encode_framed(rec, "__u", schema, sid, "value").withColumn("key", F.encode(F.col("id"), "UTF-8"))
    return publish(framed, USERS_TOPIC, partitions, ["row"]).select(
        "key", "value", "topic", "partition", "offset", "id", "email", "full_name", "signup_ts"
    )


def schema_register_version(spark: SparkSession, data_dir: str, subject: str, schema_text: str) -> DataFrame:
    """The registry after registering ``schema_text`` under ``subject`` (see ``register_version``)."""
    from tidewater.operators.registry import register_version

    return register_version(registry_table(spark, data_dir), subject, schema_text)
