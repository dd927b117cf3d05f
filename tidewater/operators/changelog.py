"""Change-log operators: flatten, order and apply change events.

A *change frame* has one row per topic record with at least
``topic, partition, offset, key_id, op, after`` (``op`` null for a
tombstone).  A key's changes are ordered by (offset, partition); offsets
compare only inside one partition, and one key always stays in one.

Latest-per-key uses ``max_by``, an aggregate with a map-side partial step,
so a hot key is reduced inside every map task before the shuffle instead of
being funnelled whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_within_groups

LIVE_OPS = ("r", "c", "u")


def log_position() -> Column:
    """Order of a key's records: offset, then partition as a tie-breaker."""
    return F.struct(F.col("offset"), F.col("partition"))


def avro_changes(decoded: DataFrame, key_field: str = "id") -> DataFrame:
    """Standard change frame from a topic decoded by :func:`decode_topic`.

    Keeps valid records (decoded values and tombstones); the key comes from
    the decoded key, falling back to the images' key field.
    """
    key_from_key = F.col("key_struct")[key_field] if "key_struct" in decoded.columns else F.lit(None)
    return decoded.where(F.col("event_error").isNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.coalesce(key_from_key, F.col("event.after")[key_field], F.col("event.before")[key_field]).alias("key_id"),
        F.col("event.op").alias("op"),
        F.col("event.before").alias("before"),
        F.col("event.after").alias("after"),
        F.col("event.source").alias("source"),
        F.col("event.ts_ms").alias("ts_ms"),
        F.col("value").isNull().alias("tombstone"),
    )


def latest_per_key(changes: DataFrame, key: str = "key_id", carry: list[str] | None = None) -> DataFrame:
    """The deciding (last) record of each key, with ``carry`` columns."""
    carry = carry or ["op", "after", "partition", "offset"]
    last = F.max_by(F.struct(*carry), log_position())
    return changes.groupBy(key).agg(last.alias("__last")).select(key, "__last.*")


def apply_changes(changes: DataFrame, key: str = "key_id", carry: list[str] | None = None) -> DataFrame:
    """Each live key's row after all changes: the last record decides.

    op 'r', 'c' or 'u' makes its after-image the row; 'd' or a tombstone
    removes the key; deleting an absent key changes nothing.
    """
    latest = latest_per_key(changes, key, carry)
    return latest.where(F.col("op").isin(*LIVE_OPS))


def after_image(changes: DataFrame, deletes: str = "drop") -> DataFrame:
    """Rows as they stand after each change.

    ``deletes='drop'`` omits deletes and tombstones; ``'null_row'`` gives
    each of them a row with every image field null.
    """
    if deletes not in ("drop", "null_row"):
        raise ValueError("deletes must be 'drop' or 'null_row'")
    if deletes == "drop":
        return changes.where(F.col("op").isin(*LIVE_OPS))
    return changes.withColumn("after", F.when(F.col("op").isin(*LIVE_OPS), F.col("after")))


def history(changes: DataFrame, key: str = "key_id") -> DataFrame:
    """Number each key's records 1, 2, ... in log order, and flag the current one.

    Numbering spreads a hot key over many tasks (see
    :func:`tidewater.operators.numbering.number_within_groups`).  The flag
    joins a per-key maximum back; adaptive execution splits a skewed key's
    partition in that join.
    """
    numbered = number_within_groups(changes, [key], ["offset", "partition"], "version")
    last = changes.groupBy(key).agg(F.max(log_position()).alias("__lastpos"))
    return (
        numbered.join(last, key, "left")
        .withColumn(
            "current",
            (F.struct("offset", "partition") == F.col("__lastpos")) & ~F.coalesce(F.col("op") == "d", F.lit(False)),
        )
        .drop("__lastpos")
    )


# ------------------------------------------------------------ captures -> events


def validate_unique_key(df: DataFrame, key: str, label: str) -> None:
    """Raise when ``key`` repeats in a capture (a diff needs unique keys)."""
    dup = df.groupBy(key).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{label}: key {key}={dup[0][0]} appears {dup[0][1]} times")


def snapshot_events(capture: DataFrame, key: str, columns: list[str], source: Column, ts_ms: Column) -> DataFrame:
    """Every row of a capture as an op 'r' event (before null)."""
    return capture.select(
        F.col(key).alias("key_id"),
        F.lit(None).cast(capture.select(F.struct(*columns)).schema[0].dataType).alias("before"),
        F.struct(*columns).alias("after"),
        source.alias("source"),
        F.lit("r").alias("op"),
        ts_ms.alias("ts_ms"),
    )


def change_events(
    old: DataFrame, new: DataFrame, key: str, columns: list[str], source: Column, ts_ms: Column
) -> DataFrame:
    """Inserts ('c'), updates ('u', with the old row) and deletes ('d') between captures.

    Rows are compared null-safely over all columns, so case, white space
    and Unicode form all count and null equals only null.
    """
    o = old.select(F.col(key).alias("__k"), F.struct(*columns).alias("__old"))
    n = new.select(F.col(key).alias("__k"), F.struct(*columns).alias("__new"))
    j = o.join(n, "__k", "full_outer")
    op = (
        F.when(F.col("__old").isNull(), F.lit("c"))
        .when(F.col("__new").isNull(), F.lit("d"))
        .when(~F.col("__old").eqNullSafe(F.col("__new")), F.lit("u"))
    )
    return (
        j.withColumn("op", op)
        .where(F.col("op").isNotNull())
        .select(
            F.col("__k").alias("key_id"),
            F.col("__old").alias("before"),
            F.when(F.col("op") != "d", F.col("__new")).alias("after"),
            source.alias("source"),
            F.col("op"),
            ts_ms.alias("ts_ms"),
        )
    )


def with_tombstones(events: DataFrame, on: bool = True) -> DataFrame:
    """Follow each 'd' event with a tombstone (seq 1, op null, value null)."""
    events = events.withColumn("tombstone", F.lit(False))
    if not on:
        return events.withColumn("seq", F.lit(0))
    seqs = F.when(F.col("op") == "d", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    exploded = events.withColumn("seq", F.explode(seqs))
    is_t = F.col("seq") == 1
    out = exploded.withColumn("tombstone", is_t)
    for c in ("before", "after", "source", "op", "ts_ms"):
        if c in events.columns:
            out = out.withColumn(c, F.when(~is_t, F.col(c)))
    return out.withColumn("seq", F.col("seq").cast("int"))
