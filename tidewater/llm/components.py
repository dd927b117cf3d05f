"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.steps import stored


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Return (a, b): every linked node ``a`` but the smallest of its component, which is ``b``.

    ``links`` has the columns a and b of one integer type.  Neighbours are
    tied to the least node around them in turns, which takes a logarithmic
    number of rounds; each is stored under ``folder``.  Minima are aggregated
    before the shuffle, so a node with very many links is no hot spot.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), f"{folder}/0")
    state = None
    for turn in range(1, 200):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.join(_least(both), "a")
        # larger neighbours go to the least node around, which may be the node itself
        large = around.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        near = large.join(_least(large), "a")
        small = near.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a > b").distinct(), f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
    raise RuntimeError("components didn't settle")
