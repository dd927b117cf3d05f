"""Find the passages of benchmark items in whole documents, and remove them.

A benchmark's windows of consecutive words form a table, and every task holds a
Bloom filter of it with a bounded size.  Documents are scanned against the filter,
and the windows that pass are joined with the table by their words.  So neither a
hash collision nor a filter that is too small for a huge benchmark can mark a clean
passage; the latter only lets more windows through to the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import with_text_columns
from tidewater.llm.steps import stored
from tidewater.llm.words import ALNUM, Words, find_words, mix, slices, text_bytes, whole_windows, window_hashes
from tidewater.session import ship_package, work_dir

#: The most bytes of the filter.
FILTER_BYTES = 64 << 20
#: Bits of the filter for each window, as long as they fit, and bits that a window sets.
BITS = 64
PROBES = 4
#: Words in a window.
WINDOW = 13

HITS = {"hits": "array<struct<start:int,end:int>>", "items": "array<string>", "n_words": "long", "n_hit": "long"}
FOUND = "__found array<struct<hash:long,passage:binary,first:int,last:int,start:int,end:int>>, n_words long"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def passage_at(lower: bytes, words: Words, first: int, size: int) -> bytes:
    """The ``size`` words from ``first`` on, joined by single spaces."""
    return b" ".join(_WORD.findall(lower, int(words.start[first]), int(words.end[first + size - 1])))


def _benchmark_windows(benchmark: DataFrame, item: str, size: int) -> DataFrame:
    """The windows of all items: word count, hash, words and item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                words, lower = find_words(texts, ALNUM), text_bytes(texts)[0].tobytes().lower()
                names, owner = part.column("item"), words.text_of
                for width in range(1, size + 1):
                    at = whole_windows(words, size) if width == size else words.first[:-1][words.counts == width]
                    if len(at):
                        passages = [passage_at(lower, words, i, width) for i in at.tolist()]
                        hashes = window_hashes(words.hash, width)[at].view(np.int64)
                        columns = [pa.array(np.full(len(at), width)), pa.array(hashes), pa.array(passages, pa.binary()), names.take(pa.array(owner[at]))]
                        yield pa.RecordBatch.from_arrays(columns, names=["width", "hash", "passage", "item"])

    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(run, "width long, hash long, passage binary, item string")


def _places(hashes: np.ndarray, probe: int, bits: int) -> np.ndarray:
    return (mix(hashes + np.uint64(probe)) & np.uint64(bits - 1)).astype(np.int64)


def _bloom_filter(windows: DataFrame, limit: int) -> np.ndarray:
    """A power of two of bits, in 64-bit words, of which every window sets some; at most ``limit`` bytes, or one word."""
    wanted = max(64, min(BITS * windows.count(), 8 * limit))
    bits = 1 << (wanted.bit_length() - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            at = np.concatenate([_places(hashes, k, bits) for k in range(PROBES)])
            bit = np.uint64(1) << (at & 63).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(bit.view(np.int64))], names=["word", "bit"])

    filled = windows.select("hash").mapInArrow(run, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow()
    table = np.zeros(bits // 64, dtype=np.uint64)
    table[filled.column("word").to_numpy()] = filled.column("bit").to_numpy().view(np.uint64)
    return table


def _scan(texts: pa.Array, table: np.ndarray, widths: list[int]) -> list[pa.Array]:
    """The windows of every text that pass the filter, and its number of words."""
    words = find_words(texts, ALNUM)
    data, offsets = text_bytes(texts)
    first, width, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size in widths:
        at = whole_windows(words, size)
        found = window_hashes(words.hash, size)[at]
        for k in range(PROBES):
            place = _places(found, k, 64 * len(table))
            known = (table[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            at, found = at[known], found[known]
        first.append(at)
        width.append(np.full(len(at), size))
        hashes.append(found)
    first, width, hashes = (np.concatenate(x) for x in (first, width, hashes))
    order = np.argsort(first, kind="stable")
    first, width, hashes = first[order], width[order], hashes[order]
    lower = data.tobytes().lower() if len(first) else b""
    owner = words.text_of[first]
    numbers = (first - words.first[owner], first + width - words.first[owner], words.start[first] - offsets[owner], words.end[first + width - 1] - offsets[owner])
    fields = [
        pa.array(hashes.view(np.int64)),
        pa.array([passage_at(lower, words, i, n) for i, n in zip(first.tolist(), width.tolist(), strict=True)], pa.binary()),
        *[pa.array(x, pa.int32()) for x in numbers],
    ]
    found = pa.StructArray.from_arrays(fields, names=["hash", "passage", "first", "last", "start", "end"])
    per_text = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), found), pa.array(words.counts, pa.int64())]


def _verified(found: DataFrame, windows: DataFrame) -> DataFrame:
    """What each ``__row`` really shares with the benchmark: ``hits``, ``items`` and ``n_hit``."""
    known = windows.groupBy("hash", "passage").agg(F.collect_set(F.coalesce("item", F.lit("None"))).alias("items"))
    shared = found.select("__row", F.explode("__found").alias("w")).select("__row", "w.*").join(known, ["hash", "passage"])
    # windows that overlap or follow each other form a span
    order = Window.partitionBy("__row").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = shared.withColumn("begins", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    spans = begins.withColumn("span", F.sum("begins").over(order)).groupBy("__row", "span").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        (F.max("last") - F.min("first")).alias("n"),
    )
    return spans.groupBy("__row").agg(
        F.sort_array(F.collect_list("hit")).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sum("n").alias("n_hit"),
    )


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    size: int = WINDOW,
    keep: list[str] | None = None,
    limit: int = FILTER_BYTES,
) -> DataFrame:
    """Add what a text shares with benchmark items.

    ``hits`` are the shared passages as byte ranges of the text, ``items`` the
    items they come from, ``n_words`` and ``n_hit`` count the text's words and
    those inside a shared window.  An item of fewer than ``size`` words is one
    window; an item or text without words shares nothing.
    """
    spark = df.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "contamination")
    windows = stored(_benchmark_windows(benchmark, item, size), f"{folder}/windows")
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())
    table = spark.sparkContext.broadcast(_bloom_filter(windows, limit))

    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in HITS]
    scanned = with_text_columns(df, lambda texts: _scan(texts, table.value, widths), FOUND, text, kept)
    # rows are numbered once and for all, as they are read twice
    found = stored(scanned.where(F.size("__found") > 0).withColumn("__row", F.monotonically_increasing_id()), f"{folder}/found")
    told = found.join(_verified(found, windows), "__row", "left")
    clean = scanned.where(F.size("__found") == 0).withColumns({"hits": F.array(), "items": F.array(), "n_hit": F.lit(0)})

    def result(rows: DataFrame) -> DataFrame:
        none = {"hits": F.array(), "items": F.array(), "n_words": F.lit(0), "n_hit": F.lit(0)}
        return rows.select(*[F.col(f"`{c}`") for c in kept], *[F.coalesce(F.col(c).cast(t), none[c].cast(t)).alias(c) for c, t in HITS.items()])

    return result(clean).union(result(told))


def is_contaminated(share: float = 0.05) -> Column:
    """Whether at least ``share`` of a text's words, and one at least, stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words"))


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", share: float = 0.05) -> DataFrame:
    """Leave out the documents that :func:`is_contaminated` tells; the others stay as they are."""
    columns = df.columns
    found = find_contamination(df.select(F.struct(*columns).alias("row"), F.col(text).alias("text")), benchmark, keep=["row"])
    return found.where(~is_contaminated(share)).select("row.*")
