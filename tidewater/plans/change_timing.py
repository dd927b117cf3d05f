"""Reports on the timing of changes: outages of the capture, and how long people wait for treatment.

Each job takes ``(spark, data_dir)`` and reads ``topic_records`` and ``schema_subjects``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import changelog as C
from tidewater.operators import json_events as J
from tidewater.operators.decode import AvroColumn, decode_framed
from tidewater.plans import topic_jobs as TJ

_SOURCE = T.StructType().add("source", T.StructType().add("name", T.StringType()).add("ts_ms", T.LongType()))
_DAY_MS = 86_400_000


def capture_outages(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """When each change connector was stalled, and how many changes of which topics it held up."""
    message = ["topic", "partition", "offset", "timestamp", "key", F.sha2("value", 256).alias("message")]
    records = TJ.records(spark, data_dir).where(F.col("value").isNotNull())
    avro = decode_framed(
        records.where(F.col("topic").isin(*TJ.AVRO_CHANGE_TOPICS)), TJ.registry(spark, data_dir), [AvroColumn("value", "event", "error", _SOURCE)]
    ).where(F.col("error").isNull()).select(*message, F.col("event.source.name").alias("connector"), F.col("event.source.ts_ms").alias("committed"))
    text = J.parse_envelopes(records.where(F.col("topic") == TJ.CUSTOMERS_TOPIC)).where(F.col("json_ok") & F.col("env.op").isNotNull())
    source = F.from_json(F.get_json_object(F.col("value").cast("string"), "$.source"), "name string, ts_ms bigint")
    plain = text.select(*message, source.alias("source")).select("*", F.col("source.name").alias("connector"), F.col("source.ts_ms").alias("committed"))
    # copies and redeliveries count once, at their first offset
    once = avro.unionByName(plain.drop("source")).groupBy("topic", "partition", "key", "message").agg(
        F.min_by(F.struct("timestamp", "connector", "committed"), "offset").alias("first")
    )
    return outages(once.select("topic", "first.*"), minutes)


def outages(changes: DataFrame, minutes: int) -> DataFrame:
    """Unbroken stretches of time covered by changes that came over ``minutes`` late, per connector.

    ``changes`` has ``connector, topic, committed`` (epoch ms) and ``timestamp``.  Each late change
    covers more than ``minutes``, so those committed within the same slot of that length overlap.  They are
    joined first, which leaves one row for each slot, however many changes a connector has.
    """
    if minutes <= 0:
        raise ValueError("minutes must be positive")
    allowed = minutes * 60_000_000
    start, end = F.col("committed") * 1000, F.unix_micros("timestamp")
    slots = changes.where(end - start > allowed).groupBy("connector", F.floor(start / allowed).alias("slot")).agg(
        F.min(start).alias("start"), F.max(end).alias("end"), F.count("*").alias("changes"), F.collect_set("topic").alias("topics")
    )
    order = Window.partitionBy("connector").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begun = slots.withColumn("begins", F.when(reached.isNull() | (F.col("start") > reached), F.col("start")))
    return begun.withColumn("begins", F.last("begins", ignorenulls=True).over(order)).groupBy("connector", "begins").agg(
        F.max("end").alias("end"), F.sum("changes").alias("changes"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("topics")))).alias("topics")
    ).select("connector", F.timestamp_micros("begins").alias("started"), F.timestamp_micros("end").alias("ended"), "changes", "topics")


def treatment_wait_curves(spark: SparkSession, data_dir: str, end: str = "2026-12-01 00:00:00Z") -> DataFrame:
    """Share of people still waiting for treatment after each number of days, per frequency of use."""
    topic = TJ.AVRO_CHANGE_TOPICS[1]
    decoded = TJ.decoded_avro_topic(spark, data_dir, topic).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    changes = C.avro_changes(decoded).select(
        "key_id", "op", "partition", "offset", F.col("source.ts_ms").alias("at"),
        F.col("after.Treatment_Sought").alias("sought"), F.col("after.Frequency_of_Use").alias("frequency_of_use"),
    )
    return wait_curves(changes, F.unix_millis(F.lit(end).cast("timestamp")))


def wait_curves(changes: DataFrame, end: F.Column) -> DataFrame:
    """Kaplan-Meier estimate of waits that begin with a key's first record, if that says 'No'.

    A wait ends with the first 'Yes'.  It is cut short by a delete or by ``end`` (epoch ms), and then
    counts among those at risk only.
    """
    stops = (F.col("op") == "d") | (F.col("sought") == "Yes")
    per_key = changes.where(F.col("at") < end).groupBy("key_id").agg(
        F.min_by(F.struct("at", "sought", "frequency_of_use"), C.log_position()).alias("first"),
        F.min_by(F.struct("at", (~F.col("op").eqNullSafe("d")).alias("sought")), F.when(stops, C.log_position())).alias("stop"),
    )
    days = F.greatest(F.floor((F.coalesce("stop.at", end) - F.col("first.at")) / _DAY_MS), F.lit(0)).cast("long")
    waits = per_key.where("first.sought = 'No'").groupBy(F.col("first.frequency_of_use").alias("frequency_of_use"), days.alias("days")).agg(
        F.count("*").alias("waits"), F.count_if("stop.sought").alias("sought")
    )
    # one row for each number of days from here on
    longest = Window.partitionBy("frequency_of_use").orderBy(F.desc("days"))
    at_risk = waits.withColumn("at_risk", F.sum("waits").over(longest)).where("sought > 0")
    so_far = Window.partitionBy("frequency_of_use").orderBy("days")
    return at_risk.select("frequency_of_use", "days", "at_risk", "sought", F.product(1 - F.col("sought") / F.col("at_risk")).over(so_far).alias("waiting"))
