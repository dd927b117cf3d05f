"""Topic record sources.

A topic log is stored as a table of Kafka-shaped records (``key, value, topic,
partition, offset, timestamp, timestampType``).  With a Kafka cluster the
same DataFrames come from ``format("kafka")``; everything downstream only
relies on those columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
POSITION = ["topic", "partition", "offset"]


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a record log stored as a table."""
    return spark.read.format(fmt).load(path)


def stream_records(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Subscribe to topics from the earliest position as a stream of raw records.

    With ``bootstrap_servers`` the Kafka source is used (needs the Kafka
    connector on the classpath; not exercised in this repository's tests).
    Otherwise the record table at ``path`` is streamed file by file.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("startingOffsets", "earliest")
        )
        if topics is not None:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path) if not path.endswith("." + fmt) else _stream_table_file(reader, path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def _stream_table_file(reader, path: str) -> DataFrame:
    """Stream a table stored as one ``name.parquet`` file or folder.

    The file source wants a folder; a one-name glob under the parent folder
    (set as ``basePath``) reads the same data either way.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("basePath", parent).load(f"{parent}/{name[:-1]}[{name[-1]}]")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): verbatim copies count once."""
    return df.dropDuplicates(POSITION)


def topic_batch_scan(
    df: DataFrame, topic: str, start_offset: int | None = None, end_offset: int | None = None
) -> DataFrame:
    """One topic between inclusive start and exclusive end offsets, keys as text.

    Bytes of a key that are no UTF-8 become U+FFFD.
    """
    cond = F.col("topic") == topic
    if start_offset is not None:
        cond = cond & (F.col("offset") >= start_offset)
    if end_offset is not None:
        cond = cond & (F.col("offset") < end_offset)
    return distinct_records(df.where(cond)).select(
        "topic",
        "partition",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        "value",
        "timestamp",
    )


def route_by_topic(df: DataFrame, routes: dict[str, str]) -> DataFrame:
    """Tag each record with the route whose topic equals its topic exactly.

    ``routes`` maps a route name (a table) to a topic.  Records of other
    topics go nowhere.  The route table is a literal map, so this stays a
    narrow projection with no join.
    """
    by_topic: dict[str, list[str]] = {}
    for route, topic in routes.items():
        by_topic.setdefault(topic, []).append(route)
    mapping = F.create_map(*[x for t, rs in by_topic.items() for x in (F.lit(t), F.array(*map(F.lit, rs)))])
    return (
        df.where(F.col("topic").isin(list(by_topic)))
        .withColumn("route", F.explode(mapping[F.col("topic")]))
        .select("route", "key", "value", "topic", "partition", "offset", "timestamp")
    )
