"""Fingerprint whole documents by consistent weighted sampling of their word shingles.

A document is a set of shingles weighted by how often they occur.  Each sample
picks one shingle and a level of its weight by gamma-distributed draws that
depend on the whole shingle alone, and keeps a hash of both.  Two documents pick the same with a probability
equal to their generalised Jaccard similarity, so the share of samples that
agree estimates it: with 64 samples the standard error is at most 0.0625.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.batches import with_text_columns
from tidewater.llm.words import mix, shingle_counts, slices
from tidewater.session import ship_package

SAMPLES = 64
#: Shingles drawn for at once.
PIECE = 2048
#: One odd factor for each sample turns a scrambled shingle into a draw.
FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
#: The low bits of a draw, which name the shingle and level; the others order the draws.
NAME = np.uint64(0xFFFF)


def _exponential(draws: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers, rising with the draws."""
    return -np.log1p(-((draws >> np.uint64(12)) + 0.5) * 2.0**-52)


def _weighted(draws: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The draws of shingles that occur more than once.

    With three exponential draws a, b and e, both c = a + b and r = e + log(c / a) follow
    Gamma(2, 1), and beta = e / r is uniform.  For weight 1 the sampled value is a itself,
    so shingles that occur once need a single draw and no logarithm.
    """
    a, b, e = _exponential(draws), _exponential(mix(draws + np.uint64(1))), _exponential(mix(draws + np.uint64(2)))
    r = e + np.log1p(b / a)
    level = np.floor(np.log(weights)[:, None] / r + e / r)
    value = -np.expm1(-(a + b) * np.exp(e - r * (level + 1)))
    order = (np.minimum(value, 1 - 2.0**-52) * 2.0**64).astype(np.uint64)
    name = mix(draws + mix(level.astype(np.uint64)))
    return np.where(level > 0, order & ~NAME | name & NAME, draws)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of :data:`SAMPLES` 16-bit samples for each text; a text without words has zeros only."""
    ids, weights, first = shingle_counts(texts)
    # only 0 is scrambled to 0, which every factor would leave as it is; no id plus 3 is 0
    ids = mix(ids + np.uint64(3))
    least = np.full((len(texts), SAMPLES), np.iinfo(np.uint64).max, dtype=np.uint64)
    filled = np.flatnonzero(np.diff(first))
    starts = first[filled]
    for begin in range(0, len(ids), PIECE):
        piece = slice(begin, min(begin + PIECE, len(ids)))
        draws = ids[piece][:, None] * FACTORS
        heavy = np.flatnonzero(weights[piece] > 1)
        if len(heavy):
            draws[heavy] = _weighted(draws[heavy], weights[piece][heavy])
        a, b = np.searchsorted(starts, begin, side="right") - 1, np.searchsorted(starts, piece.stop, side="left")
        cuts = np.maximum(starts[a:b], begin) - begin
        owners = filled[a:b]
        least[owners] = np.minimum(least[owners], np.minimum.reduceat(draws, cuts, axis=0))
    out = (least & NAME).astype(np.uint16)
    out[np.diff(first) == 0] = 0
    return out


def _hex(samples: np.ndarray) -> pa.Array:
    size = samples.shape[1] * 4
    text = np.ascontiguousarray(samples.astype(">u2")).tobytes().hex()
    return pa.array([text[i : i + size] for i in range(0, len(text), size)], pa.string())


def add_fingerprints(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``: four hexadecimal digits for each sample.

    Equal texts have equal fingerprints.  All texts without words, null ones
    included, share the fingerprint of zeros.
    """
    return with_text_columns(df, lambda texts: [_hex(fingerprints(texts))], "fingerprint string", text, keep)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of agreeing samples, row by row."""
    return (a == b).mean(axis=1)


EDITS = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def _edited(text: str, after: str) -> str:
    cut = len(text) // 3
    return text[: len(text) - cut] + after[:cut]


def compare_with_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Compare every document with a spliced copy of itself, and with its neighbour.

    The copy has its last third replaced by the beginning of the next document
    in descending ``key`` order; after the last comes the first.  This measures
    how well fingerprints separate an edited copy from a different document.
    Rows without a key are left out, as they have no place in the order.

    Documents are dealt out in ranges of the key.  The first document of each
    range also goes to the range before it, so that neighbours always meet.
    """
    spark = df.sparkSession
    ship_package(spark)
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    keys = rows.select("key")
    cuts = sorted({int(x) for x in keys.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.1 / ranges)})
    # the number of cuts at or below the key; there are as many cuts as partitions
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= F.col("key")))
    placed = rows.withColumn("part", part)
    # the largest key of each range, one for a range, precedes the range above it
    tops = {r["part"]: r["top"] for r in keys.withColumn("part", part).groupBy("part").agg(F.max("key").alias("top")).collect()}
    order = sorted(tops)
    above = {tops[p]: order[(k + 1) % len(order)] for k, p in enumerate(order)}
    homes = F.array("part")
    if above:
        guests = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])
        homes = F.when(F.col("key").isin(list(above)), F.array("part", guests[F.col("key")])).otherwise(homes)
    dealt = placed.select("key", "text", F.posexplode(homes).alias("guest", "part")).repartition("part")
    ordered = dealt.sortWithinPartitions("part", "guest", F.desc("key"))
    schema = T.StructType([T.StructField("key", T.LongType()), *T._parse_datatype_string(EDITS).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for piece in slices(batch):
                both = pa.Table.from_batches([held, piece] if held is not None else [piece]).combine_chunks().to_batches()[0]
                yield _compare(both)
                held = both.slice(both.num_rows - 1)

    def _compare(both: pa.RecordBatch) -> pa.RecordBatch:
        texts = both.column("text").to_pylist()
        guest, parts, keys = (both.column(c).to_numpy() for c in ("guest", "part", "key"))
        # a guest ends its range; what follows belongs to another
        own = np.flatnonzero((guest[:-1] == 0) & (parts[:-1] == parts[1:]))
        copies = [_edited(texts[i], texts[i + 1]) for i in own]
        prints = fingerprints(both.column("text"))
        edited = fingerprints(pa.array(copies, pa.string()))
        columns = [
            pa.array(keys[own]),
            pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([sha256(c.encode("utf-8")).hexdigest() for c in copies], pa.string()),
            _hex(prints[own]),
            _hex(edited),
            pa.array(likeness(prints[own], edited), pa.float64()),
            pa.array(likeness(prints[own], prints[own + 1]), pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ordered.mapInArrow(run, schema).withColumnRenamed("key", key)
