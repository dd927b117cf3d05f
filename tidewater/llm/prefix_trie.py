"""Which beginnings conversations share: the trie of their turns, one row per node.

Caches of computed prefixes pay off where many conversations start alike.  A node is
a distinct sequence of first turns; its members are the conversations that start so.

Turns become ids, and a conversation becomes one row for every :data:`WIDTH` turns, with
a column for each position and the node that the row before led to.  One ``ROLLUP`` over these
columns then gives all nodes of all depths at once, however long conversations are.

A node is named by its depth and its smallest member.  A conversation ``c`` is the smallest
member of no node down to some depth and of all its nodes from there on.  That depth, ``top``,
is what sums over subtrees need: every turn of ``c`` before ``top`` is shared with a smaller
conversation, so its bytes are saved, and no other turn's are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.steps import stored
from tidewater.session import ship_package, work_dir

#: Positions in one row, and so columns in the rollup.
WIDTH = 8
#: Ids joined to one string at a time.
_PIECE = 10_000
_GOES_ON = (1 << 62)


def _step(seed: int, position: Column, turn: Column) -> Column:
    """What a turn at a position adds to the id of the node it leads to; nothing without a turn."""
    return F.when(turn.isNotNull(), F.xxhash64(F.lit(seed), position, turn)).otherwise(F.lit(0).cast("long"))


def turn_blocks(turns: DataFrame, members: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per conversation and ``width`` turns, with a turn id in each column ``t0``, ``t1``, ...

    ``node1`` and ``node2`` identify the turns before the row, ``bytes`` counts theirs, and
    ``ends`` is the length of the conversation in the row where it ends.  A conversation
    without turns has one row of nulls.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
                    F.octet_length(text).cast("long").alias("bytes"))
    slim = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), turn.alias("id"))
    start = members.select("conv_id").distinct().select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).alias("id"))
    order = Window.partitionBy("conv_id").orderBy(F.col("id").isNotNull(), F.col("turn").asc_nulls_first(), "id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        slim.unionByName(start).where(F.col("conv_id").isNotNull())
        .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
        .withColumn("last", F.lead("conv_id").over(order).isNull())
        .select("*", *[_step(s, F.col("depth"), F.col("id")).alias(f"step{s}") for s in (1, 2)])
        .select(
            "conv_id", "depth", "last", "id",
            *[F.coalesce(F.bit_xor(f"step{s}").over(before), F.lit(0)).alias(f"node{s}") for s in (1, 2)],
            F.coalesce(F.sum("id.bytes").over(before), F.lit(0)).alias("bytes"),
        )
    )
    block = F.greatest(F.floor((F.col("depth") - 1) / width), F.lit(0)).cast("long")
    first = F.col("depth") % width == 1 if width > 1 else F.lit(True)
    place = (F.col("depth") - 1) % width
    return numbered.groupBy("conv_id", block.alias("block")).agg(
        *[F.coalesce(F.max(F.when(first, F.col(c))), F.lit(0)).alias(c) for c in ("node1", "node2", "bytes")],
        F.max(F.when(F.col("last"), F.col("depth"))).alias("ends"),
        *[F.max(F.when(place == k, F.col("id"))).alias(f"t{k}") for k in range(width)],
    )


def _rollup(blocks: DataFrame, width: int, measures: str) -> DataFrame:
    """All nodes with ``measures`` over their members.

    ``node1``, ``node2`` and ``up1``, ``up2`` identify the node and its parent, and
    ``before`` counts the bytes of the turns above the node's own.
    """
    places = [f"t{k}" for k in range(width)]
    grouped = blocks.sparkSession.sql(
        f"""SELECT block, node1, node2, bytes, {", ".join(places)}, {width} - bit_count(grouping_id()) AS level, {measures}
            FROM {{blocks}} GROUP BY block, node1, node2, bytes, ROLLUP({", ".join(places)})""",
        blocks=blocks,
    )
    level, turns = F.col("level"), F.array(*places)
    own = F.when(level > 0, F.element_at(turns, F.greatest(level, F.lit(1))))
    # a group whose last position is empty stands for conversations that ended above it
    real = own.isNotNull() | ((level == 0) & (F.col("block") == 0))
    depth = F.col("block") * width + level
    inside = F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + F.coalesce(t["bytes"], F.lit(0)))

    def node(seed: int) -> Column:
        steps = [_step(seed, F.col("block") * width + k + 1, F.col(t)) for k, t in enumerate(places)]
        return reduce(Column.bitwiseXOR, steps, F.col(f"node{seed}"))

    nodes = grouped.where(real).select(
        "*", depth.cast("long").alias("depth"), own.alias("own"), node(1).alias("n1"), node(2).alias("n2"),
        (F.col("bytes") + inside).alias("through"),
    )
    return nodes.drop("node1", "node2", "block", "bytes", "level", *places).select(
        "*",
        *[F.col(f"n{s}").bitwiseXOR(_step(s, F.col("depth"), F.col("own"))).alias(f"up{s}") for s in (1, 2)],
        (F.col("through") - F.coalesce("own.bytes", F.lit(0))).alias("before"),
    ).drop("own").withColumnsRenamed({"n1": "node1", "n2": "node2"})


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first; null roles and texts count as empty.  ``members``
    may name conversations that have no turns.  Rows without a ``conv_id`` are left out.  Returns
    conv_id (the smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves, saved_tokens (bytes of turns in the subtree that need no second computation)
    and ends_sha256 (of the ids of members with no further turn).
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "prefix-trie")
    members = turns if members is None else members
    blocks = stored(turn_blocks(turns, members, width), f"{folder}/blocks")

    # where each conversation first is the smallest member, and whether it makes a leaf
    first = _rollup(blocks, width, f"min(conv_id) AS conv_id, max(coalesce(ends, {_GOES_ON})) AS deepest")
    tops = stored(first.groupBy("conv_id").agg(
        F.min("depth").alias("top"),
        F.min_by(F.struct("up1", "up2", "before"), "depth").alias("up"),
        F.max((F.col("deepest") == F.col("depth")).cast("long")).alias("leaf"),
    ), f"{folder}/tops")

    ended = _rollup_ends(blocks, width)
    shared = ended.join(tops, "conv_id", "left").select(
        "conv_id", F.coalesce("up.before", "through").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    nodes = stored(_rollup(
        blocks.join(shared, "conv_id"), width,
        f"min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) AS shared, "
        f"min_by(shared, conv_id) AS shared_first, min_by(coalesce(ends, {_GOES_ON}), conv_id) AS ends",
    ), f"{folder}/nodes")

    key = ["depth", "node1", "node2"]
    branches = tops.where("top > 0").groupBy(
        (F.col("top") - 1).alias("depth"), F.col("up.up1").alias("node1"), F.col("up.up2").alias("node2")
    ).agg(F.count("*").alias("branches"))
    above = nodes.select(F.col("conv_id").alias("parent"), (F.col("depth") + 1).alias("top"), F.col("node1").alias("u1"), F.col("node2").alias("u2"))
    t = tops.alias("t")
    parents = t.join(above.alias("p"), (F.col("t.top") == F.col("p.top")) & (F.col("t.up.up1") == F.col("u1")) & (F.col("t.up.up2") == F.col("u2")))
    parents = parents.select("conv_id", F.col("t.top").alias("depth"), "parent")
    ends = digest_ids(ended.withColumnRenamed("ends", "depth"), key)
    return (
        nodes.join(branches, key, "left").join(ends, key, "left").join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            (F.coalesce("branches", F.lit(0)) + (F.col("ends") > F.col("depth")).cast("long")).alias("n_children"),
            "n_leaves",
            (F.col("shared") - F.col("shared_first") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
            F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def _rollup_ends(blocks: DataFrame, width: int) -> DataFrame:
    """One row per conversation: its length, the node where it ends and its bytes."""
    places = [F.col(f"t{k}") for k in range(width)]

    def node(seed: int) -> Column:
        steps = [_step(seed, F.col("block") * width + k + 1, t) for k, t in enumerate(places)]
        return reduce(Column.bitwiseXOR, steps, F.col(f"node{seed}"))

    size = reduce(Column.__add__, [F.coalesce(t["bytes"], F.lit(0)) for t in places], F.col("bytes"))
    return blocks.where(F.col("ends").isNotNull()).select("conv_id", "ends", node(1).alias("node1"), node(2).alias("node2"), size.alias("through"))


def digest_ids(rows: DataFrame, key: list[str]) -> DataFrame:
    """SHA-256 of the ``conv_id`` of each group, ascending and joined by commas.

    Groups may hold any share of the rows: ids are sorted and joined in pieces by many
    tasks, and one task then hashes a group's pieces as they stream by.
    """
    ids = rows.select(*key, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    width = len(key)
    columns = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in key)

    def groups(batch: pa.RecordBatch) -> Iterator[tuple[tuple, list]]:
        start, rows = 0, list(zip(*(c.to_pylist() for c in batch.columns[:width])))
        values = batch.columns[width].to_pylist()
        for end in range(1, len(rows) + 1):
            if end == len(rows) or rows[end] != rows[start] or end - start == _PIECE:
                yield rows[start], values[start:end]
                start = end

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*k, v[0], ",".join(map(str, v))) for k, v in groups(batch)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=[*key, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for k, pieces in groups(batch):
                if k != now:
                    if state:
                        done.append((*now, state.hexdigest()))
                    now, state = k, hashlib.sha256()
                    state.update(pieces.pop(0).encode())
                for piece in pieces:
                    state.update(f",{piece}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*key, "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*now, state.hexdigest())], names=[*key, "sha256"])

    joined = ids.mapInArrow(join, f"{columns}, first {rows.schema['conv_id'].dataType.simpleString()}, ids string")
    sorted_pieces = joined.repartition(*key).sortWithinPartitions(*key, "first").select(*key, "ids")
    return sorted_pieces.mapInArrow(digest, f"{columns}, sha256 string")
