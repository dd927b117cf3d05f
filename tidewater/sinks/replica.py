"""A stored copy of a keyed table that is brought up to date by replacing only key ranges that differ.

Each range of keys has a digest: its number of rows, and sums of two hashes of every row.  Sums
add up, so the digests of the ranges in a block make the block's digest.  Copy and source are compared
block by block, then range by range in blocks that differ, and row by row only in ranges that do.

Layout: ``rows/version=<run>/block=<b>`` for the blocks that a run replaced, ``ranges/version=<run>``
for the digests after it, ``changes/version=<run>`` for its report, and ``blocks/version=<run>``,
written last, for the version in which each block lies.  A run that stops before that changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import hadoop_path

_DIGEST = ["rows", "sum_a", "sum_b"]
_START, _BLOCK = "range_start", "block"


class Replica:
    """A copy under ``root`` of a table whose ``key`` is a unique whole number, never null.

    ``range_size`` is the number of keys in a range, ``block_ranges`` the number of ranges in a
    block.  A copy keeps both for good.  One row for each block reaches the driver.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, range_size: int = 10, block_ranges: int = 100_000):
        self.spark, self.root, self.key = spark, root, key
        self.range_size, self.block_size = range_size, range_size * block_ranges

    def _from(self, size: int) -> Column:
        key = F.col(self.key).cast("long")
        return key - F.pmod(key, F.lit(size))

    def _digests(self, rows: DataFrame) -> DataFrame:
        # a hash passes over nulls, so each column is followed by whether it is null
        values = [v for c in sorted(rows.columns) for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
        hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)") for seed in (1, 2)]
        sums = [F.sum(h).cast("decimal(38,0)").alias(n) for h, n in zip(hashes, _DIGEST[1:])]
        return rows.groupBy(self._from(self.block_size).alias(_BLOCK), self._from(self.range_size).alias(_START)).agg(F.count("*").alias("rows"), *sums)

    @staticmethod
    def _differing(a: DataFrame, b: DataFrame, by: str) -> DataFrame:
        """Values of ``by`` whose digests differ; a missing one differs from any."""
        total = [F.sum(c).cast("decimal(38,0)").alias(c) for c in _DIGEST]
        one, other = (df.groupBy(by).agg(*total).select(by, F.struct(*_DIGEST).alias(side)) for df, side in ((a, "one"), (b, "other")))
        return one.join(other, by, "full").where(~F.col("one").eqNullSafe(F.col("other"))).select(by)

    def _version(self) -> int:
        """The last complete run, -1 before the first."""
        pattern, fs = hadoop_path(self.spark, f"{self.root}/blocks/version=*/_SUCCESS")
        return max((int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(pattern) or []), default=-1)

    def _blocks(self, version: int) -> dict[int, int]:
        if version < 0:
            return {}
        return {r.block: r.version for r in self.spark.read.parquet(f"{self.root}/blocks/version={version}").collect()}

    def _read(self, blocks: dict[int, int], like: DataFrame) -> DataFrame:
        paths = [f"{self.root}/rows/version={v}/{_BLOCK}={b}" for b, v in blocks.items()]
        return self.spark.read.schema(like.schema).parquet(*paths) if paths else like.where(F.lit(False))

    def read(self) -> DataFrame:
        """All rows of the copy."""
        version = self._version()
        if version < 0:
            raise FileNotFoundError(f"no copy under {self.root}")
        return self._read(self._blocks(version), self.spark.read.parquet(f"{self.root}/rows/version=0").drop(_BLOCK))

    def store(self, rows: DataFrame) -> None:
        """Store the first copy of a table."""
        if self._version() >= 0:
            raise FileExistsError(f"{self.root} holds a copy already")
        self._digests(rows).write.mode("overwrite").parquet(f"{self.root}/ranges/version=0")
        self._write(rows, 0, {})

    def _write(self, rows: DataFrame, version: int, kept: dict[int, int]) -> None:
        at = f"{self.root}/rows/version={version}"
        # a block is written in key order by the few tasks that hold it
        placed = rows.withColumn(_BLOCK, self._from(self.block_size)).repartitionByRange(_BLOCK, self.key)
        placed.sortWithinPartitions(_BLOCK, self.key).write.mode("overwrite").partitionBy(_BLOCK).parquet(at)
        found, fs = hadoop_path(self.spark, f"{at}/{_BLOCK}=*")
        written = {int(s.getPath().getName().split("=")[1]): version for s in fs.globStatus(found) or []}
        blocks = self.spark.createDataFrame(list((kept | written).items()), f"{_BLOCK} long, version long")
        blocks.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/blocks/version={version}")

    def sync(self, source: DataFrame) -> DataFrame:
        """Make the copy equal to ``source``; returns the ranges that differed.

        ``range_start, old_rows, new_rows, differing``: rows in the copy before and in the source,
        and the number of keys that only one of them has or whose rows differ.  Values are compared exactly,
        null equal to null and NaN to NaN.
        """
        last = self._version()
        now = last + 1
        self._digests(source).write.mode("overwrite").parquet(f"{self.root}/ranges/version={now}")
        old, new = (self.spark.read.parquet(f"{self.root}/ranges/version={v}") for v in (last, now))
        stored = self._blocks(last)
        changed = [r[0] for r in self._differing(old, new, _BLOCK).collect()]
        in_changed = F.col(_BLOCK).isin(changed)
        ranges = self._differing(old.where(in_changed), new.where(in_changed), _START)

        copy = self._read({b: v for b, v in stored.items() if b in changed}, source).withColumn(_START, self._from(self.range_size))
        theirs = source.where(self._from(self.block_size).isin(changed)).withColumn(_START, self._from(self.range_size)).join(ranges, _START, "left_semi")
        row = F.struct(*[F.col(f"`{c}`") for c in source.columns])
        before = copy.join(ranges, _START, "left_semi").select(_START, self.key, row.alias("before"))
        both = before.join(theirs.select(_START, self.key, row.alias("after")), [_START, self.key], "full")
        both.groupBy(_START).agg(
            F.count("before").alias("old_rows"), F.count("after").alias("new_rows"),
            F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("differing"),
        ).write.mode("overwrite").parquet(f"{self.root}/changes/version={now}")
        rows = copy.join(ranges, _START, "left_anti").unionByName(theirs).select(*source.columns)
        self._write(rows, now, {b: v for b, v in stored.items() if b not in changed})
        return self.spark.read.parquet(f"{self.root}/changes/version={now}")

    def equals(self, source: DataFrame) -> bool:
        """Whether the stored rows, read anew, have the digests of ``source``."""
        return self._differing(self._digests(self.read()), self._digests(source), _BLOCK).isEmpty()
