"""Totals per group, kept current from a change stream by adding and subtracting rows.

When a key's row changes, its old values are subtracted from the totals of its old group and
its new ones added to those of its new group.  So a batch costs as much as its own changes,
however many rows the totals stand for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changelog as C
from tidewater.operators.decode import decode_topic
from tidewater.operators.registry import Registry
from tidewater.session import discard, hadoop_path
from tidewater.sinks.lake import lake_append, not_landed
from tidewater.sources.topics import POSITION
from tidewater.streaming.fanout import run_stream
from tidewater.streaming.state import merge_state_batch

GROUP = "Investment_Type"
#: Sums are kept as decimals, which add up to the same whatever the order.
SUMS = {"Portfolio_Value": "decimal(38,0)", "Investment_Returns____": "decimal(38,12)"}
_COUNTS = ["investors", *[f"n_{c}" for c in SUMS]]


def corrections(changed: DataFrame) -> DataFrame:
    """What the changed keys take from and add to the totals of each group."""

    def part(side: str, sign: int) -> DataFrame:
        live = changed.where(F.col(f"{side}.op").isin(*C.LIVE_OPS)).select(f"{side}.after.*")
        return live.select(
            GROUP, F.lit(sign).cast("long").alias("investors"),
            *[(F.col(c).isNotNull().cast("long") * sign).alias(f"n_{c}") for c in SUMS],
            *[(F.coalesce(F.col(c), F.lit(0)).cast(t) * sign).cast(t).alias(f"sum_{c}") for c, t in SUMS.items()],
        )

    return part("old", -1).unionByName(part("new", 1))


def _versions(spark: SparkSession, path: str) -> list[int]:
    done, fs = hadoop_path(spark, f"{path}/version=*/_SUCCESS")
    return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(done) or [])


def add_totals(spark: SparkSession, added: DataFrame, path: str, batch_id: int) -> None:
    """Add corrections to the totals before this batch and store the result as its version."""
    older = [v for v in _versions(spark, path) if v < batch_id]
    both = [added, *[spark.read.parquet(f"{path}/version={v}").select(*added.columns) for v in older[-1:]]]
    sums = [F.sum(c).alias(c) for c in _COUNTS] + [F.sum(f"sum_{c}").cast(t).alias(f"sum_{c}") for c, t in SUMS.items()]
    reduce(DataFrame.unionByName, both).groupBy(GROUP).agg(*sums).write.mode("overwrite").parquet(f"{path}/version={batch_id}")
    discard(spark, [f"{path}/version={version}" for version in older[:-1]])


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals: one row per group that has rows."""
    now = spark.read.parquet(f"{path}/version={_versions(spark, path)[-1]}").where("investors > 0")
    value, returns = SUMS
    return now.select(
        GROUP, "investors",
        F.when(F.col(f"n_{value}") > 0, F.col(f"sum_{value}")).alias("portfolio_value"),
        F.when(F.col(f"n_{returns}") > 0, F.col(f"sum_{returns}").cast("double") / F.col(f"n_{returns}")).alias("mean_returns"),
    )


def totals_batch(spark: SparkSession, batch: DataFrame, batch_id: int, registry: DataFrame, topic: str, root: str) -> None:
    """Bring the totals under ``root`` up to date with one batch of deliveries.

    A position counts once: in the lowest delivery of this batch, unless an earlier batch had
    it.  Records without a key and values that don't decode change nothing.
    """
    tag = f"t0-{batch_id:012d}"
    first = batch.where(F.col("topic") == topic).groupBy(*POSITION).agg(F.min_by(F.struct("key", "value", "timestamp"), "delivery").alias("record"))
    records = not_landed(first.select(*POSITION, "record.*"), root, "seen", tag).persist()
    try:
        changes = C.avro_changes(decode_topic(records.where(F.col("key").isNotNull()), Registry.load(registry), topic))
        changed = merge_state_batch(spark, changes, f"{root}/state", batch_id, ["op", "after", "partition", "offset"])
        if changed is not None:
            add_totals(spark, corrections(changed), f"{root}/totals", batch_id)
        lake_append(records.select(*POSITION), root, "seen", tag)
    finally:
        records.unpersist()


def keep_totals(spark: SparkSession, deliveries: DataFrame, registry: DataFrame, topic: str, root: str) -> None:
    """Read a stream of deliveries to its present end; a later call with the same ``root`` goes on from there."""
    run_stream(deliveries, lambda batch, k: totals_batch(spark, batch, k, registry, topic, root), f"{root}/checkpoint")
