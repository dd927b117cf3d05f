"""Remove passages that an earlier document already has.

A passage is a window of consecutive words.  To find the windows that several
documents share, not every position is compared: positions modulo a period
belong to a difference cover, a set in which every difference modulo the period
occurs.  Wherever two equal windows lie in their documents, some position in
both of them is covered at the same distance from their beginnings.  So the
short anchors at covered positions, three of seven, meet for every shared
window.  Only the windows round shared anchors are then compared in full.

Within a task, equal anchors and windows are settled at once, and just one
document of each set goes on to be compared with those of other tasks.  A line
that a third of all documents share thus reaches the shuffle once a task part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.steps import stored
from tidewater.llm.words import SPACED, Words, find_words, mix, slices, text_bytes, whole_windows, window_hashes
from tidewater.session import ship_package, work_dir

WINDOW = 13
#: Every difference modulo 7 is a difference of two of these.
PERIOD, COVER = 7, (0, 1, 3)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the anchors of all texts."""
    size = window - PERIOD + 1
    at = whole_windows(words, size)
    text_of = words.text_of[at]
    covered = np.isin((at - words.first[text_of]) % PERIOD, COVER) & (words.counts[text_of] >= window)
    at = at[covered]
    return at, window_hashes(words.hash, size)[at]


def _settle(hashes: np.ndarray, second: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group equal hashes of a task's part: (hash, second, key, settled), one row for each hash and document.

    The first document of each hash stays open; the others are settled, as an
    earlier document has the same.  A settled row's hash is masked by its key,
    which spreads the rows of a frequent hash.  ``settled`` is 2 for an open row
    that other rows of the part matched.
    """
    order = np.lexsort((keys, hashes))
    hashes, second, keys = hashes[order], second[order], keys[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])
    hashes, second, keys = hashes[new], second[new], keys[new]
    later = np.zeros(len(hashes), dtype=bool)
    later[1:] = hashes[1:] == hashes[:-1]
    settled = later.astype(np.int8)
    settled[np.flatnonzero(later[1:] & ~later[:-1])] = 2
    return np.where(later, hashes ^ mix(keys), hashes), second, keys, settled


def _member(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in its text's list."""
    lists = lists.fill_null([]) if lists.null_count else lists
    known = np.asarray(lists.flatten()).view(np.uint64)
    whose = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    pairs = np.sort(mix(known + mix(whose)))
    wanted = mix(values + mix(owner))
    if not len(pairs):
        return np.zeros(len(values), dtype=bool)
    return pairs[np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)] == wanted


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


_OPEN = "hash long, second long, key long, settled byte"
_NAMES = ["hash", "second", "key", "settled"]


def _unmask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        keys, hashes = (b.column(n).to_numpy().view(np.uint64) for n in ("key", "hash"))
        yield _batch([keys, np.where(b.column("settled").to_numpy() == 1, hashes ^ mix(keys), hashes)], ["key", "hash"])


def _by_key(rows: DataFrame) -> DataFrame:
    return rows.mapInArrow(_unmask, "key long, hash long").groupBy("key").agg(F.collect_list("hash").alias("hashes"))


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that a document with a smaller key has too.

    Words are runs without ASCII white space, compared unchanged.  Returns one
    row for each document: ``key``, ``n_words``, ``n_removed``, and ``kept``, the words
    that stay joined by single spaces.  A null or empty text has no words.
    Keys are integers and unique; rows without a key are kept whole, and of
    rows with equal keys none is earlier.
    """
    spark = df.sparkSession
    ship_package(spark)
    root = work_dir(spark, "passages")
    docs = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    keyed = docs.where(F.col("key").isNotNull())

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), SPACED[0])
                at, hashes = _anchors(words, window)
                keys = part.column("key").to_numpy()[words.text_of[at]].view(np.uint64)
                hashes, _, keys, settled = _settle(hashes, hashes, keys)
                yield _batch([hashes, keys, settled], ["hash", "key", "settled"])

    same = Window.partitionBy("hash")
    found = keyed.mapInArrow(anchors, "hash long, key long, settled byte")
    # both the first and the later documents of a shared anchor go on
    shared = found.withColumn("low", F.min("key").over(same)).withColumn("high", F.max("key").over(same)).where("settled > 0 or low < high")
    anchored = stored(_by_key(shared.select("hash", "key", "settled")), f"{root}/anchors")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), SPACED[0])
                at, hashes = _anchors(words, window)
                near = np.zeros(len(words.hash) + 1, dtype=np.int64)
                hit = at[_member(hashes, words.text_of[at], part.column("hashes"))]
                np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
                np.add.at(near, hit + 1, -1)
                full = whole_windows(words, window)
                full = full[np.cumsum(near)[full] > 0]
                keys = part.column("key").to_numpy()[words.text_of[full]].view(np.uint64)
                first, second = (window_hashes(words.hash, window, seed)[full] for seed in (0, 1))
                yield _batch(list(_settle(first, second, keys)), _NAMES)

    compared = keyed.join(anchored, "key").mapInArrow(windows, _OPEN)
    # settled rows have a masked hash and meet no other row
    first = F.min("key").over(Window.partitionBy("hash", "second"))
    repeated = compared.withColumn("low", first).where("settled = 1 or low < key").select("hash", "key", "settled")
    removed = stored(_by_key(repeated), f"{root}/windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), SPACED[0])
                data, offsets = text_bytes(part.column("text"))
                full = whole_windows(words, window)
                hit = full[_member(window_hashes(words.hash, window)[full], words.text_of[full], part.column("hashes"))]
                depth = np.zeros(len(words.hash) + 1, dtype=np.int64)
                depth[hit] += 1
                depth[hit + window] -= 1
                keep = np.cumsum(depth[:-1]) == 0
                raw, first = data.tobytes(), words.first
                kept = []
                for k in range(part.num_rows):
                    own = raw[offsets[k] : offsets[k + 1]].split()
                    mine = keep[first[k] : first[k + 1]]
                    kept.append(b" ".join(own if mine.all() else compress(own, mine.tolist())))
                gone = np.diff(np.r_[0, np.cumsum(~keep)][first])
                columns = [part.column("key"), pa.array(words.counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "n_removed", "kept"])

    out = docs.join(removed, "key", "left").mapInArrow(cut, "key long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("key", key)
