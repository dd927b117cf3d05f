"""Deal rows out to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring, and a row goes to the
owner of the next point clockwise from its key's hash.  A shard takes no more
rows than its capacity; what overflows continues clockwise to the next shard
with room.  Capacities differ by one row at most and add up to the number of
rows, so the counts of the shards do too, while a change of the number of
shards moves few rows besides those that have to move.

The ring has a fixed number of cells, and points lie between cells.  Only the
row counts of the cells, a table of fixed size, come to the driver; it answers
with the runs of rows, counted round the ring, that each shard takes.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a hash that name its cell.
CELL_BITS = 16


def ring_owners(shards: int, points: int) -> list[tuple[int, int]]:
    """The ring's points in clockwise order: the cell that ends at each, and the shard that owns it."""
    ring = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.blake2b(f"{shard}:{point}".encode(), digest_size=8).digest()
            ring.setdefault(int.from_bytes(digest, "big") >> (64 - CELL_BITS), shard)
    return sorted(ring.items())


def deal_cells(counts: dict[int, int], shards: int, points: int) -> list[tuple[int, int, int, int, int, int]]:
    """Deal the rows of all cells to the shards within their capacities.

    Returns runs (cell, first, last, shard, slot, home): the rows ``first`` to
    ``last`` of a cell, counted from 1, go to ``shard``, there to the slots
    from ``slot`` on; ``home`` is the shard that owns the cell.
    """
    ring = ring_owners(shards, points)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken = [0] * shards
    runs, waiting = [], []

    def take(shard: int, cell: int, first: int, last: int, home: int) -> int:
        """Give a shard what it has room for; return the first row left over."""
        n = min(room[shard] - taken[shard], last - first + 1)
        if n > 0:
            runs.append((cell, first, first + n - 1, shard, taken[shard], home))
            taken[shard] += n
        return first + max(n, 0)

    k = 0
    for cell in sorted(counts):
        while k < len(ring) and ring[k][0] < cell:
            k += 1
        at = k % len(ring)
        left = take(ring[at][1], cell, 1, counts[cell], ring[at][1])
        if left <= counts[cell]:
            waiting.append((at, cell, left, counts[cell], ring[at][1]))
    for at, cell, first, last, home in waiting:
        while first <= last:
            at = (at + 1) % len(ring)
            first = take(ring[at][1], cell, first, last, home)
    return runs


def assign_shards(df: DataFrame, key: str, shards: int, points: int = 64, order: list[str] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, ... in each shard) and ``home_shard`` (the ring's choice without capacities).

    ``order`` names further columns that tell rows with equal keys apart, so
    that a repeated run deals them out alike.  A null key has a place on the
    ring like any other.  An empty table stays empty.
    """
    place = F.xxhash64(F.col(key))
    placed = df.withColumn("__place", place).withColumn("__cell", F.shiftrightunsigned("__place", 64 - CELL_BITS))
    counts = {r[0]: r[1] for r in placed.groupBy("__cell").count().collect()}
    runs = deal_cells(counts, shards, points)
    columns = ["__cell", "__first", "__last", "shard", "__slot", "home_shard"]
    table = df.sparkSession.createDataFrame(
        pd.DataFrame(runs or [(0, 0, 0, 0, 0, 0)], columns=columns),
        "__cell long, __first long, __last long, shard int, __slot long, home_shard int",
    )
    in_cell = Window.partitionBy("__cell").orderBy("__place", key, *(order or []))
    numbered = placed.withColumn("__n", F.row_number().over(in_cell))
    return (
        # one row for each cell and each change of shard within one: bounded by the ring
        numbered.join(F.broadcast(table), "__cell")
        .where(F.col("__n").between(F.col("__first"), F.col("__last")))
        .withColumn("slot", F.col("__slot") + F.col("__n") - F.col("__first"))
        .drop("__place", "__cell", "__n", "__first", "__last", "__slot")
    )
