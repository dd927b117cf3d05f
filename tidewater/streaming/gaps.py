"""Watch a stream of deliveries for offsets that stay missing.

An offset is missing once a higher one of its partition has arrived without it.  A delivery's number
is the clock: a gap that is still open ``patience`` deliveries later is reported, in the batch
that brings that delivery.  Under ``root`` lie

* ``state/version=<batch>``: the highest offset of each partition, and the gaps that are still within
  their patience.  A batch builds on the version before it, so a replay writes the same again.
* ``reported/batch=<batch>`` and ``late/batch=<batch>``: gaps reported, and offsets that came late.

So the cost of a batch depends on its own records and on young gaps, not on all gaps there ever were.
Partitions are cut into blocks of offsets, so that a busy one is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import discard, hadoop_path
from tidewater.streaming.fanout import run_stream

BLOCK = 1 << 20
LOG = ["topic", "partition"]
_GAP = "topic string, partition int, first_offset long, last_offset long, opened long"
_HEAD = "topic string, partition int, head long, delivery long"
_LATE = "topic string, partition int, offset long, arrived long"


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK).cast("long")


def new_gaps(arrivals: DataFrame) -> DataFrame:
    """Gaps above the former ``head`` of each partition, with the delivery that ``opened`` them.

    ``arrivals`` has ``offset, arrived, head`` for offsets above the head.  An offset that came in
    a later delivery than a higher one is a gap of its own.
    """
    placed = arrivals.withColumn("block", _block("offset"))
    # what a block needs to know of the others: the offset before it, and the first delivery above it
    down = Window.partitionBy(*LOG).orderBy(F.desc("block"))
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    edges = placed.groupBy(*LOG, "block").agg(F.max("offset").alias("top"), F.min("arrived").alias("first"), F.max("head").alias("head"))
    edges = edges.select(*LOG, "block", F.coalesce(F.lead("top").over(down), "head").alias("below"), F.min("first").over(above).alias("later"))
    down = Window.partitionBy(*LOG, "block").orderBy(F.desc("offset"))
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    known = placed.drop("head").join(edges, [*LOG, "block"]).select(
        *LOG, "offset", "arrived",
        F.coalesce(F.lead("offset").over(down), "below").alias("previous"),
        F.least(F.min("arrived").over(above), "later").alias("higher"),
    )
    before = F.struct((F.col("previous") + 1).alias("first_offset"), (F.col("offset") - 1).alias("last_offset"), F.least("arrived", "higher").alias("opened"))
    itself = F.struct(F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), F.col("higher").alias("opened"))
    found = F.array_compact(F.array(F.when(F.col("previous") + 1 < F.col("offset"), before), F.when(F.col("arrived") > F.col("higher"), itself)))
    return known.select(*LOG, F.inline(found))


def split_gaps(gaps: DataFrame, arrivals: DataFrame, patience: int | None = None) -> DataFrame:
    """Cut gaps at the offsets that arrived in them: ``first_offset, last_offset, opened, closed``.

    With a ``patience``, only arrivals within it cut a gap.  Gaps of one partition don't overlap, and each offset
    has one arrival.  Both are merged in offset order, block by block.
    """
    blocks = gaps.withColumn("block", F.explode(F.sequence(_block("first_offset"), _block("last_offset"))))
    start, end = F.greatest("first_offset", F.col("block") * BLOCK), F.least("last_offset", (F.col("block") + 1) * BLOCK - 1)
    starts = blocks.select(*LOG, "block", start.alias("at"), F.lit(None).cast("long").alias("arrived"), F.struct(end.alias("end"), "opened").alias("gap"))
    events = starts.unionByName(arrivals.select(*LOG, _block("offset").alias("block"), F.col("offset").alias("at"), "arrived"), allowMissingColumns=True)
    order = Window.partitionBy(*LOG, "block").orderBy("at", F.col("arrived").isNotNull())
    inside = events.withColumn("gap", F.last("gap", ignorenulls=True).over(order)).where(F.col("at") <= F.col("gap.end"))
    if patience is not None:
        inside = inside.where(F.col("arrived").isNull() | (F.col("arrived") <= F.col("gap.opened") + patience))
    after = F.lead(F.when(F.col("arrived").isNotNull(), F.col("at"))).over(order)
    came = F.col("arrived").isNotNull()
    rest = F.struct((F.col("at") + came.cast("int")).alias("first_offset"), F.coalesce(after - 1, "gap.end").alias("last_offset"), F.lit(None).cast("long").alias("closed"))
    hit = F.when(came, F.struct(F.col("at").alias("first_offset"), F.col("at").alias("last_offset"), F.col("arrived").alias("closed")))
    pieces = inside.select(*LOG, F.col("gap.opened").alias("opened"), F.array_compact(F.array(hit, rest)).alias("pieces"))
    return pieces.select(*LOG, "opened", F.inline("pieces")).where("first_offset <= last_offset")


def join_neighbours(gaps: DataFrame, within: list[str | Column]) -> DataFrame:
    """One row for each longest run of offsets with equal ``opened`` and ``closed``."""
    order = Window.partitionBy(*within).orderBy("first_offset")
    what = F.struct("opened", "closed")
    follows = (F.lag("last_offset").over(order) + 1 == F.col("first_offset")) & F.lag(what).over(order).eqNullSafe(what)
    runs = gaps.withColumn("begins", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("first_offset")))
    runs = runs.withColumn("begins", F.last("begins", ignorenulls=True).over(order))
    return runs.groupBy(*LOG, F.col("begins").alias("first_offset")).agg(F.max("last_offset").alias("last_offset"), F.first("opened").alias("opened"), F.first("closed").alias("closed"))


def _versions(spark: SparkSession, root: str, below: int) -> list[int]:
    """Complete states before a batch, oldest first; the heads are written last."""
    pattern, fs = hadoop_path(spark, f"{root}/state/version=*/heads/_SUCCESS")
    found = (int(s.getPath().getParent().getParent().getName().split("=")[1]) for s in fs.globStatus(pattern) or [])
    return sorted(v for v in found if v < below)


def watch_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, patience: int) -> None:
    """Take in a batch of whole deliveries: report gaps whose patience has ended, and note what came late."""
    older = _versions(spark, root, batch_id)
    last = f"{root}/state/version={older[-1]}" if older else None
    heads = spark.read.schema(_HEAD).parquet(f"{last}/heads") if last else spark.createDataFrame([], _HEAD)
    pending = spark.read.schema(_GAP).parquet(f"{last}/pending") if last else spark.createDataFrame([], _GAP)
    arrivals = batch.groupBy(*LOG, "offset").agg(F.min("delivery").alias("arrived")).persist()
    try:
        seen = arrivals.groupBy(*LOG).agg(F.max("offset").alias("head"), F.max("arrived").alias("delivery"))
        now = heads.unionByName(seen).groupBy(*LOG).agg(F.max("head").alias("head"), F.max("delivery").alias("delivery"))
        clock = now.agg(F.max("delivery")).first()[0]
        if clock is None:
            return
        # one row for each partition of a topic
        placed = arrivals.join(F.broadcast(heads.drop("delivery")), LOG, "left").withColumn("head", F.coalesce("head", F.lit(-1)))
        fresh = new_gaps(placed.where("offset > head")).persist()
        late = placed.where("offset <= head").select(*LOG, "offset", "arrived").unionByName(
            arrivals.join(fresh.where("first_offset = last_offset").select(*LOG, F.col("first_offset").alias("offset")), [*LOG, "offset"], "left_semi")
        )
        late.write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        still = split_gaps(pending.unionByName(fresh), late, patience).where("closed IS NULL").drop("closed").persist()
        due = F.col("opened") + patience <= clock
        still.where(due).write.mode("overwrite").parquet(f"{root}/reported/batch={batch_id}")
        still.where(~due).write.mode("overwrite").parquet(f"{root}/state/version={batch_id}/pending")
        now.coalesce(1).write.mode("overwrite").parquet(f"{root}/state/version={batch_id}/heads")
        still.unpersist()
        fresh.unpersist()
    finally:
        arrivals.unpersist()
    discard(spark, [f"{root}/state/version={version}" for version in older[:-1]])


def watch_gaps(spark: SparkSession, deliveries: DataFrame, root: str, patience: int = 3) -> None:
    """Read a stream of deliveries, by rising number, to its present end; a later call with the same ``root`` goes on from there."""
    run_stream(deliveries, lambda batch, k: watch_batch(spark, batch, k, root, patience), f"{root}/checkpoint")


def read_gaps(spark: SparkSession, root: str) -> DataFrame:
    """All gaps reported so far: ``first_offset, last_offset, opened`` and ``closed``, null while a gap is open."""
    reported = spark.read.schema(_GAP).parquet(f"{root}/reported")
    late = spark.read.schema(_LATE).parquet(f"{root}/late").groupBy(*LOG, "offset").agg(F.min("arrived").alias("arrived"))
    pieces = join_neighbours(split_gaps(reported, late), [*LOG, _block("first_offset")])
    return join_neighbours(pieces, LOG).select(*LOG, "first_offset", "last_offset", "opened", "closed")
