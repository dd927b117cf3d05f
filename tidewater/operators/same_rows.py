"""Group rows that are equal in all but a few columns, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import discard, work_dir


def _digest(*values: Column) -> Column:
    """Equal for equal values; nulls equal each other only."""
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def group_almost_equal(df: DataFrame, id_col: str, same: str, attributes: list[str]) -> DataFrame:
    """``id, group_id, entries``: rows equal in ``same`` and in all ``attributes`` but one at most belong together.

    ``group_id`` is the least id of the group, ``entries`` its number of rows; rows that are linked
    through others are one group.  ``id`` is unique and never null; a row whose ``same`` is null stays alone.
    Two rows differ in one attribute at most just when they agree on all attributes but some one.  So each
    distinct row gets one key for every attribute left out, and rows meet at keys, never in pairs.
    """
    spark, root = df.sparkSession, work_dir(df.sparkSession, "almost-equal")
    columns = [F.col(a).alias(f"a{i}") for i, a in enumerate(attributes)]
    keys = F.array(*[_digest(F.lit(i).alias("left_out"), F.col(same).alias("same"), *columns[:i], *columns[i + 1:]) for i in range(len(columns))])
    rows = df.select(F.col(id_col).alias("id"), F.when(F.col(same).isNotNull(), _digest(F.col(same).alias("same"), *columns)).alias("row"), keys.alias("keys"))
    named = rows.where(F.col("row").isNotNull())
    named.groupBy("row").agg(F.min("id").alias("node"), F.count("*").alias("n"), F.first("keys").alias("keys")).write.parquet(f"{root}/nodes")
    nodes = spark.read.parquet(f"{root}/nodes")
    by_key = nodes.select("node", F.explode("keys").alias("key"))
    shared = by_key.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    by_key.join(shared, "key").write.parquet(f"{root}/links")
    labels = _least_linked(spark, spark.read.parquet(f"{root}/links"), root)
    placed = nodes.join(labels, "node", "left").select("row", "n", F.coalesce("label", "node").alias("group_id"))
    sizes = placed.groupBy("group_id").agg(F.sum("n").alias("entries"))
    found = rows.select("id", "row").join(placed.join(sizes, "group_id").drop("n"), "row", "left")
    return found.select("id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("entries", F.lit(1)).cast("long").alias("entries"))


def _least_linked(spark: SparkSession, links: DataFrame, root: str) -> DataFrame:
    """The least node that each node reaches through shared keys: ``node, label``.

    Each step takes the least label at a node's keys, and then that node's own label, so that
    long chains shorten quickly.  Steps are stored, and only the last one stays.
    """
    at = f"{root}/labels-0"
    links.select("node", F.col("node").alias("label")).distinct().write.parquet(at)
    step, changed = 0, True
    while changed:
        labels = spark.read.parquet(at)
        least = links.join(labels, "node").groupBy("key").agg(F.min("label").alias("label"))
        near = links.join(least, "key").groupBy("node").agg(F.min("label").alias("label"))
        further = near.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step += 1
        after = f"{root}/labels-{step}"
        near.join(further, "label").select("node", F.col("next").alias("label")).write.parquet(after)
        changed = not spark.read.parquet(after).join(labels.withColumnRenamed("label", "before"), "node").where("label < before").isEmpty()
        discard(spark, [at])
        at = after
    return spark.read.parquet(at)
