"""Join documents whose sets of word shingles are alike, without losing a pair.

Two sets with a Jaccard similarity of at least 0.75 differ in no more shingles
than a seventh of their sizes added up.  So the universe of shingles is cut
into segments by a hash, more of them for larger sets, and every set is indexed
by what it has in each segment.  If two sets may differ in ``d`` shingles, one of
any ``d + 1`` segments must be equal in both, so each set needs to be indexed
under its first ``d + 1`` segments only, empty ones left aside.  Which index is
used depends on the size of the set:

* Sets of up to six shingles can differ in one.  They are indexed as a whole and, from
  four shingles on, with each left out, which is far more selective than segments would be.
* Larger sets are indexed by segments, for the band of their own size and, if
  a similar set can be that large, for the next band.
* The rare set with too few segments in use is also indexed by single shingles.

Near copies meet under many keys, most of which have the same sets under them; such
keys count as one.  Sets that meet are compared by parity sketches first: the bits in
which the sketches of two sets differ are a lower bound for the shingles in
which the sets do, so no pair is lost.  What remains is verified exactly.

In a group of very many near copies, comparing all pairs would be wasteful.
The sets of a group are first tied to a few leaders among them; once those links
are verified, only sets that are not yet connected are compared with each other.
Two sets that meet under many keys are paired under the smallest of them: each set
carries its smallest keys, and a pair that has one of them in common is left to that key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.steps import stored
from tidewater.llm.words import mix, shingle_counts, slices
from tidewater.session import ship_package, work_dir

#: Sets up to this size are indexed as a whole and with one shingle left out.
SMALL = 6
#: Sizes of one band grow by this factor, so a similar set is in the same band or the next.
BAND = 16 / 9
#: Segments of a band as a share of its largest size: enough for all but a few sets to use as many as they need.
SEGMENTS = 0.4
#: Sets of a group that are compared with all others at a time.
TILE = 512
#: Smallest keys that a set carries; sets with none of them in common may be paired more than once.
LOWEST = 12


def _bounds() -> np.ndarray:
    sizes = [SMALL + 1]
    while sizes[-1] < 1 << 40:
        sizes.append(int(np.ceil(sizes[-1] * BAND)))
    return np.array(sizes, dtype=np.int64)


#: Smallest size of each band.
BOUNDS = _bounds()


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]
    return np.diff(total[starts])


def _segment_keys(ids: np.ndarray, owner: np.ndarray, sizes: np.ndarray, band: np.ndarray, segments: np.ndarray, budget: np.ndarray) -> tuple[np.ndarray, ...]:
    """Index sets by the content of their first ``budget + 1`` segments in use; also tell how many they use."""
    segment = mix(ids + np.uint64(1)) % segments[owner].astype(np.uint64)
    order = np.argsort(owner.astype(np.uint64) << np.uint64(44) | segment, kind="stable")
    segment, owner, values = segment[order], owner[order], mix(ids[order])
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1])
    at = np.flatnonzero(new)
    content = _sums(values, np.r_[at, len(values)])
    whose = owner[at]
    used = np.bincount(whose, minlength=len(sizes))
    place = np.arange(len(at)) - np.r_[0, np.cumsum(used)][whose]
    keep = place <= budget[whose]
    label = segment[at] * np.uint64(64) + band[whose].astype(np.uint64)
    return mix(content + mix(label))[keep], whose[keep], used


def index_keys(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index keys of some sets, and the set of each."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [], []

    small = (sizes > 0) & (sizes <= SMALL)
    whole = _sums(mix(ids), first)
    keys.append(mix(whole[small]))
    owners.append(np.flatnonzero(small))
    # a set of three or fewer is similar to no part of itself
    part = (small & (sizes > 3))[owner]
    keys.append(mix(whole[owner[part]] - mix(ids[part])))
    owners.append(owner[part])

    own = np.searchsorted(BOUNDS, sizes, side="right") - 1
    largest = sizes * 4 // 3
    for step in (0, 1):
        band = own + step
        takes = (band >= 0) & (largest >= BOUNDS[np.maximum(band, 0)]) & (sizes > 0)
        top = BOUNDS[np.maximum(band, 0) + 1] - 1
        budget = (sizes + np.minimum(largest, top)) // 7
        part = takes[owner]
        for segments in (np.maximum(1, (SEGMENTS * top).astype(np.int64)), np.full(len(sizes), 1 << 43)):
            # the second time round, sets that use too few segments have one for each shingle
            made, whose, used = _segment_keys(ids[part], owner[part], sizes, band + 1, segments, budget)
            keys.append(made)
            owners.append(whose)
            part = (takes & (used <= budget))[owner]
            if not part.any():
                break
    return np.concatenate(keys), np.concatenate(owners)


def sketches(ids: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Parity sketches: bit ``i`` tells whether an odd number of shingles hash to it; two to four bits a shingle."""
    sizes = np.diff(first)
    bits = sketch_bits(sizes)
    start = np.r_[0, np.cumsum(bits)]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = start[owner] + (mix(ids + np.uint64(2)) & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(at, minlength=start[-1]).astype(np.uint8) & 1, bitorder="little").tobytes()
    return [odd[a // 8 : b // 8] for a, b in zip(start, start[1:], strict=False)]


def sketch_bits(sizes: np.ndarray) -> np.ndarray:
    """Twice the power of two from a size on, 128 at least."""
    return np.left_shift(2, np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64))


def _fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """Shorten sketches to ``words`` 64-bit words; parities of joined places add up."""
    return np.bitwise_xor.reduce(sketch.reshape(len(sketch), -1, words), axis=1)


def _near(sizes: np.ndarray, sketch: np.ndarray, size: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Which pairs of sets, by broadcasting, may be similar."""
    apart = np.bitwise_count(sketch ^ one).sum(axis=-1, dtype=np.int64)
    return (7 * apart <= sizes + size) & (4 * np.minimum(sizes, size) >= 3 * np.maximum(sizes, size))


def _meet_earlier(key: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of sets, by their smallest keys, also meet under a key smaller than ``key``."""
    return ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] < key)).any(axis=(1, 2))


def group_pairs(
    key: int, sizes: np.ndarray, sketch: list[bytes], parts: np.ndarray, lowest: np.ndarray, leaders: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a group's sets that may be similar, are in different parts and don't meet under a smaller key.

    With ``leaders``, each set is paired with the first one left that it may be
    similar to, whatever their other keys; sets without a leader become leaders themselves.
    """
    words = min(len(s) for s in sketch) // 8
    table = np.stack([_fold(np.frombuffer(s, dtype="<u8")[None], words)[0] for s in sketch])
    left, right = [], []
    if leaders:
        rest = np.arange(len(sizes))
        while len(rest) > 1:
            first, rest = rest[0], rest[1:]
            near = _near(sizes[rest], table[rest], sizes[first], table[first])
            right.append(rest[near])
            left.append(np.full(near.sum(), first))
            rest = rest[~near]
    elif (parts != parts[0]).any():
        for begin in range(0, len(sizes), TILE):
            a = np.arange(begin, min(begin + TILE, len(sizes)))
            for other in range(begin, len(sizes), TILE):
                b = np.arange(other, min(other + TILE, len(sizes)))
                near = _near(sizes[b][None], table[b][None], sizes[a][:, None], table[a][:, None])
                i, j = np.nonzero(near & (parts[a][:, None] != parts[b][None]) & (a[:, None] < b[None]))
                new = ~_meet_earlier(key, lowest[a[i]], lowest[b[j]])
                left.append(a[i][new])
                right.append(b[j][new])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _candidates(shared: DataFrame, members: DataFrame, leaders: bool) -> DataFrame:
    """Distinct pairs (a, b) of sets that share a key and may be similar, with a < b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            keys = table.column("key").to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            # the last group may go on in the next batch
            yield from pairs(table.slice(0, last))
            held = table.slice(last).combine_chunks().to_batches()[0] if len(keys) else None
        if held is not None:
            yield from pairs(pa.Table.from_batches([held]))

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        keys, sets, sizes, parts = (table.column(c).to_numpy() for c in ("key", "set", "size", "part"))
        sketch = table.column("sketch").to_pylist()
        lowest = table.column("lowest").combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        a, b = [], []
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            left, right = group_pairs(keys[i], sizes[i:j], sketch[i:j], parts[i:j], lowest[i:j], leaders)
            a.append(sets[i:j][left])
            b.append(sets[i:j][right])
        a, b = np.concatenate(a), np.concatenate(b)
        if len(a):
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    known = members.select("set", "size", "part", "sketch")
    if leaders:
        known = known.withColumn("lowest", F.array(F.lit(0).cast("long")))
    else:
        # sets with fewer keys are filled up with the largest integer, which is below no key
        filled = F.concat(F.sort_array(F.collect_list("key")), F.array_repeat(F.lit((1 << 63) - 1), LOWEST))
        known = known.join(shared.groupBy("set").agg(F.slice(filled, 1, LOWEST).alias("lowest")), "set")
    rows = shared.join(known, "set").select("key", "set", "size", "part", "sketch", "lowest")
    return rows.repartition("key").sortWithinPartitions("key", "set").mapInArrow(run, "a long, b long").distinct()


def _verified(pairs: DataFrame, members: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose sets have a similarity of 0.75 or more, by their shingles."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, _, first = shingle_counts(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("set"), lists], names=["set", "ids"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    texts = docs.join(members.join(wanted, "set").select("set", F.col("first").alias("key")), "key").select("set", "text")
    sets = texts.mapInArrow(shingles, "set long, ids array<long>")
    both = pairs.join(sets.select(F.col("set").alias("a"), F.col("ids").alias("x")), "a")
    both = both.join(sets.select(F.col("set").alias("b"), F.col("ids").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= 75 * (F.size("x") + F.size("y") - common)).select("a", "b")


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by chains of links between sets with a Jaccard similarity of 0.75 or more.

    A document's set has its distinct shingles of five words, in lower case (A-Z)
    and split at ASCII white space; a shorter text is one shingle.  Returns one
    row for each document: ``key``, ``n_shingles``, and ``component_id``, the smallest
    key of its group.  A text that is null or has no word is linked with nothing.
    Keys are unique integers; rows without one are left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    root = work_dir(spark, "similar")
    docs = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, _, first = shingle_counts(part.column("text"))
                columns = [pa.array(_sums(mix(ids), first).view(np.int64)), pa.array(np.diff(first)), pa.array(sketches(ids, first), pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("key"), *columns], names=["key", "set", "size", "sketch"])

    described = stored(docs.mapInArrow(describe, "key long, set long, size long, sketch binary"), f"{root}/documents")
    # equal sets count as one from here on
    members = described.where("size > 0").groupBy("set").agg(F.min("key").alias("first"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    members = stored(members.withColumn("part", F.col("set")), f"{root}/sets")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, _, first = shingle_counts(part.column("text"))
                sets = _sums(mix(ids), first)
                once = np.zeros(len(sets), dtype=bool)
                once[np.unique(sets, return_index=True)[1]] = True
                keep = np.repeat(once, np.diff(first))
                keys, owner = index_keys(ids[keep], np.r_[0, np.cumsum(np.where(once, np.diff(first), 0))])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sets[owner].view(np.int64))], names=["key", "set"])

    same = Window.partitionBy("key")
    indexed = docs.mapInArrow(index, "key long, set long").select(
        "set",
        F.min("set").over(same).alias("low"),
        F.max("set").over(same).alias("high"),
        F.sum(F.hash("set").cast("long")).over(same).alias("members"),
    )
    # near copies meet under many keys; keys with the same sets under them count as one
    groups = indexed.where("low < high").select(F.xxhash64("low", "high", "members").alias("key"), "set")
    shared = stored(groups.distinct(), f"{root}/shared")

    links = stored(_verified(stored(_candidates(shared, members, True), f"{root}/near1"), members, docs), f"{root}/links1")
    groups = connected_components(links, f"{root}/groups1")
    joined = members.drop("part").join(groups.select(F.col("a").alias("set"), F.col("b").alias("part")), "set", "left")
    parted = stored(joined.withColumn("part", F.coalesce("part", "set")), f"{root}/parted")
    more = stored(_candidates(shared, parted, False), f"{root}/near2")
    links = links.unionByName(stored(_verified(more, members, docs), f"{root}/links2"))
    groups = connected_components(links, f"{root}/groups2")

    placed = members.select("set", "first").join(groups.select(F.col("a").alias("set"), F.col("b").alias("part")), "set", "left")
    placed = placed.withColumn("part", F.coalesce("part", "set"))
    least = placed.groupBy("part").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "part").select("set", "component_id")
    out = described.select("key", "set", "size").join(named, "set", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key"))
    return out.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"))
