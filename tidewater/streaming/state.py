"""The current row of every key, kept batch by batch in buckets.

Keys are dealt to buckets by hash, and a batch rewrites only the buckets of its own keys:
``<path>/version=<batch>/bucket=<k>``.  The newest version of each bucket counts.  A batch
builds on older versions only, so one that is replayed writes the same again.  Deletes
stay as markers, or an older record that comes late would revive its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import changelog as C
from tidewater.session import discard, hadoop_path

BUCKETS = 16


def _bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS)).alias("bucket")


def _versions(spark: SparkSession, path: str, below: int | None = None) -> dict[int, list[int]]:
    """The complete versions of each bucket, oldest first."""
    folder, fs = hadoop_path(spark, path)
    found: dict[int, list[int]] = {}
    for done in fs.globStatus(hadoop_path(spark, f"{path}/version=*/_SUCCESS")[0]) or [] if fs.exists(folder) else []:
        at = done.getPath().getParent()
        version = int(at.getName().split("=")[1])
        if below is None or version < below:
            for part in fs.listStatus(at):
                if part.getPath().getName().startswith("bucket="):
                    found.setdefault(int(part.getPath().getName().split("=")[1]), []).append(version)
    return {bucket: sorted(versions) for bucket, versions in found.items()}


def _read(spark: SparkSession, path: str, newest: dict[int, int]) -> DataFrame:
    return spark.read.parquet(*[f"{path}/version={v}/bucket={b}" for b, v in newest.items()])


def merge_state_batch(
    spark: SparkSession, changes: DataFrame, path: str, batch_id: int, carry: list[str], key: str = "key_id"
) -> DataFrame | None:
    """Merge a batch of changes into the state; returns the keys of its buckets with ``old`` and ``new``.

    The record with the highest log position decides, and of copies of one position the
    first that came.  Changes without a key belong to no row and are left out.  None means that
    nothing changed.
    """
    latest = C.latest_per_key(changes.where(F.col(key).isNotNull()), key, carry)
    row = F.struct(*carry)
    fresh = latest.select(key, row.alias("row"), F.lit(False).alias("stored"))
    touched = [r[0] for r in latest.select(_bucket(key)).distinct().collect()]  # BUCKETS rows at most
    if not touched:
        return None
    older = _versions(spark, path, below=batch_id)
    newest = {b: older[b][-1] for b in touched if b in older}
    both = fresh
    if newest:
        both = fresh.unionByName(_read(spark, path, newest).select(key, row.alias("row"), F.lit(True).alias("stored")))
    order = F.struct("row.offset", "row.partition", "stored")
    merged = both.groupBy(key).agg(F.max_by("row", order).alias("new"), F.max_by(F.when(F.col("stored"), F.col("row")), "stored").alias("old"))
    merged.select(key, "new.*", _bucket(key)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={batch_id}")
    # the version before this one stays for a replay of this batch; those before it are done with
    for bucket in newest:
        discard(spark, [f"{path}/version={version}/bucket={bucket}" for version in older[bucket][:-1]])
    return merged


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of all keys; deleted ones are left out."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no state written under {path}")
    return _read(spark, path, {b: v[-1] for b, v in versions.items()}).where(F.col("op").isin(*C.LIVE_OPS))
