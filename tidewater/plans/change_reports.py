"""Reports from change logs: strict decoding, state at the end of each day, lost changes.

Each job takes ``(spark, data_dir)`` and reads ``topic_records`` and, for Avro
topics, ``schema_subjects``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changelog as C
from tidewater.operators import json_events as J
from tidewater.operators.decode import decode_with_schema
from tidewater.operators.numbering import number_within_groups
from tidewater.plans import topic_jobs as TJ
from tidewater.sources.topics import distinct_records


def avro_decode(spark: SparkSession, data_dir: str, schema: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """The addiction topic's values decoded with one schema, by default the latest; bad ones are marked."""
    topic = TJ.AVRO_CHANGE_TOPICS[1]
    schema = schema or TJ.registry(spark, data_dir).latest(f"{topic}-value")[2]
    values = TJ.records(spark, data_dir).where((F.col("topic") == topic) & F.col("value").isNotNull())
    decoded = decode_with_schema(distinct_records(values), schema, mode)
    fields = [F.col("event.after")[c].alias(c) for c in TJ.ADDICTION_FIELDS]
    return decoded.select("partition", "offset", "ok", F.col("event.op").alias("op"), *fields)


def education_daily_state(
    spark: SparkSession, data_dir: str, first_day: str = "2026-09-01", last_day: str = "2026-11-30"
) -> DataFrame:
    """Learners and their mean grade per education level at the end of each day (UTC)."""
    topic = TJ.AVRO_CHANGE_TOPICS[0]
    decoded = TJ.decoded_avro_topic(spark, data_dir, topic).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    changes = C.avro_changes(decoded).select(
        "key_id", "op", "partition", "offset",
        TJ.utc_day_of_millis(F.col("source.ts_ms")).alias("day"),
        F.col("after.Education_Level").alias("education_level"),
        F.col("after.Average_Grade").alias("grade"),
    )
    return state_by_day(changes, first_day, last_day)


def state_by_day(changes: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Count live keys per level at the end of each day from first to last.

    A key's changes are first reduced to the deciding one of each day, so what a
    busy key brings to the later steps is bounded by the number of days.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    state = F.struct("offset", "partition", "op", "education_level", "grade")
    daily = (
        changes.where(F.col("day") <= last)
        .groupBy("key_id", F.greatest("day", first).alias("day"))
        .agg(F.max_by(state, C.log_position()).alias("state"))
    )
    # one entry for each day with changes; the state holds until the next of them
    days = F.array_sort(F.collect_list(F.struct("day", "state")))
    per_key = daily.groupBy("key_id").agg(days.alias("days"))
    until = F.coalesce(F.get("days", F.col("at") + 1)["day"], F.date_add(last, 1))
    spans = per_key.select("days", F.posexplode("days").alias("at", "entry")).select(
        F.col("entry.day").alias("since"),
        F.date_sub(until, 1).alias("until"),
        # a change that arrived late may be older in the log than one of an earlier day
        F.array_max(F.transform(F.slice("days", 1, F.col("at") + 1), lambda d: d["state"])).alias("state"),
    )
    live = spans.where(F.col("state.op").isin(*C.LIVE_OPS)).select(
        F.explode(F.sequence("since", "until")).alias("day"), "state.education_level", "state.grade"
    )
    return live.groupBy("day", "education_level").agg(
        F.count(F.lit(1)).alias("learners"), F.avg("grade").alias("mean_grade")
    )


def change_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer changes whose old image is not the row that the log had left: a change before them was lost."""
    return lost_changes(TJ.records(spark, data_dir).where(F.col("topic") == TJ.CUSTOMERS_TOPIC))


def _normal(image: Column) -> Column:
    """Digest of a JSON image that ignores spacing and member order; null for no image."""
    return F.sha2(F.coalesce(F.to_json(F.try_parse_json(image)), image), 256)


def lost_changes(records: DataFrame) -> DataFrame:
    """Compare each JSON change with the one before it under its key.

    Redelivered messages count once, at their first offset.  Only digests of
    messages and images are shuffled, and a busy key is spread over many tasks.
    """
    parsed = J.parse_envelopes(records.where(F.col("value").isNotNull() & F.col("key").isNotNull()))
    events = parsed.where(F.col("json_ok") & F.col("env.op").isNotNull()).select(
        "partition", "offset", "key", J.json_key_id("key").alias("id"), F.sha2("value", 256).alias("message"),
        F.col("env.op").alias("op"), _normal(F.col("env.before")).alias("before"), _normal(F.col("env.after")).alias("after"),
    )
    once = events.where(F.col("id").isNotNull()).groupBy("partition", "key", "message").agg(
        F.min("offset").alias("offset"), *[F.first(c).alias(c) for c in ("id", "op", "before", "after")]
    )
    numbered = number_within_groups(once.drop("key", "message"), ["id"], ["offset", "partition"], "version")
    previous = numbered.select(
        "id", (F.col("version") + 1).alias("version"), F.col("offset").alias("previous_offset"),
        F.when(F.col("op") != "d", F.col("after")).alias("known"),
    )
    reason = (
        F.when(F.col("before").isNotNull() & F.col("known").isNull(), "row_missing")
        .when(F.col("before").isNull() & F.col("known").isNotNull(), "row_unexpected")
        .when(F.col("before") != F.col("known"), "differs")
    )
    compared = numbered.join(previous, ["id", "version"], "left").where(F.col("op").isin("c", "u", "d"))
    return compared.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "id", "op", "reason", "previous_offset"
    )
