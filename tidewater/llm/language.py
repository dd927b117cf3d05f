"""Tell the language of whole texts by cross-parsing entropy.

A text is cut into the longest phrases that occur in a sample of a language;
the language whose sample covers it with the fewest, normalised by the
information one phrase carries, is its own.  A suffix automaton of each sample
follows a match letter by letter and knows when it ends, so a text is parsed
in one pass of constant work a byte.

Texts are parsed in blocks of :data:`BLOCK` bytes side by side, which bounds the
passes however long a text is and costs one extra phrase a block at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import pieces, with_text_columns
from tidewater.llm.memory import held
from tidewater.llm.words import text_bytes

#: Labelled texts sampled for each language, and characters taken of each: the bound on what the model is fitted to.
SAMPLE_TEXTS = 80
SAMPLE_CHARS = 400
BLOCK = 256
UNKNOWN = "und"

_ENDS = np.int32(1 << 30)


def _letters() -> np.ndarray:
    """Class of each byte: letters in lower case and bytes of non-ASCII characters keep theirs, others share 1."""
    code = np.ones(256, dtype=np.int64)
    code[97:123] = code[65:91] = np.arange(2, 28)
    code[128:] = np.arange(28, 156)
    return code


LETTERS = _letters()
CLASSES = 156


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at < 0:
            continue
        target = step[at][c]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        # the target also ends longer strings, which keep it to themselves
        split = len(step)
        step.append(dict(step[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = split
        while at >= 0 and step[at].get(c) == target:
            step[at][c] = split
            at = link[at]
    return step


class Parser:
    """Counts the phrases of texts against one language's sample."""

    def __init__(self, sample: str) -> None:
        codes = LETTERS[np.frombuffer(sample.encode("utf-8"), dtype=np.uint8)]
        self.bits = math.log2(len(codes) + 2)
        step = suffix_automaton(codes.tolist())
        used = sorted({c for s in step for c in s})
        # class 0 pads blocks and changes nothing; 1 stands for all bytes that the sample lacks
        self.code = np.ones(CLASSES, dtype=np.int32)
        self.code[used] = np.arange(2, len(used) + 2)
        self.width = width = len(used) + 2
        start = np.zeros(width, dtype=np.int32)
        for c, target in step[0].items():
            start[self.code[c]] = target * width
        table = np.tile(start | _ENDS, (len(step), 1))
        table[:, 0] = np.arange(len(step), dtype=np.int32) * width
        for state, targets in enumerate(step):
            for c, target in targets.items():
                table[state, self.code[c]] = target * width
        self.table = table.ravel()

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Phrases in each column of letter classes."""
        codes = self.code[blocks]
        codes[blocks == 0] = 0
        state = np.zeros(blocks.shape[1], dtype=np.int32)
        count = np.ones(blocks.shape[1], dtype=np.int32)
        for row in codes:
            state += row
            np.take(self.table, state, out=state, mode="clip")
            count += state >> 30
            state &= _ENDS - 1
        return count


def _parsers(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, Parser]]:
    return [(language, Parser(text)) for language, text in samples]


def _blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of all texts in columns of BLOCK bytes, and the first column of each text."""
    data, at = text_bytes(texts)
    columns = np.r_[0, np.cumsum(-(-np.diff(at) // BLOCK))]
    grid = np.zeros(int(columns[-1]) * BLOCK, dtype=np.uint8)
    shift = np.repeat(columns[:-1] * BLOCK - at[:-1], np.diff(at))
    grid[np.arange(len(data)) + shift] = LETTERS[data]
    return np.ascontiguousarray(grid.reshape(-1, BLOCK).T), columns


def _identify(texts: pa.Array, samples: tuple[tuple[str, str], ...]) -> list[pa.Array]:
    blocks, columns = _blocks(texts)
    parsers = held("language", samples, lambda: _parsers(samples))
    costs = np.zeros((len(parsers), len(texts)))
    for k, (_, parser) in enumerate(parsers):
        total = np.r_[0, np.cumsum(parser.phrases(blocks))]
        costs[k] = (total[columns[1:]] - total[columns[:-1]]) * parser.bits
    known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not parsers:
        return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
    best = costs.argmin(axis=0)
    odds = np.exp2(np.maximum(costs.min(axis=0) - costs, -60.0)).sum(axis=0)
    names = np.array([name for name, _ in parsers], dtype=object)[best]
    return [pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, 1 / odds, 0.0))]


def sample_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS
) -> tuple[tuple[str, str], ...]:
    """Sample each language's labelled texts: about ``texts`` of them, ``chars`` characters of each, from all its parts.

    Rows without text or label are left out.  Equal texts count once, so a language of
    many copies is sampled like any other; each has one text at least.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(F.trim(text)) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    draw = F.pmod("hash", F.lit(1_000_003)) / 1_000_003
    sizes = rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"), F.min(draw).alias("least")).collect()
    if not sizes:
        return ()
    share = F.lit(0.0)
    for r in sizes:
        share = F.when(F.col("lang") == r["lang"], max(r["least"], min(1.0, 2 * texts / r["n"]))).otherwise(share)
    drawn = rows.where(draw <= share).select("lang", pieces(F.col("text"), chars, 4).alias("text")).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    found: dict[str, list[str]] = {name: [] for name in sorted(r["lang"] for r in sizes)}
    for r in drawn.withColumn("place", place).where(F.col("place") <= texts).orderBy("lang", "place").collect():
        found[r["lang"]].append(r["text"])
    return tuple((name, " ".join(parts)) for name, parts in found.items())


def identify_languages(df: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, one of the sampled languages, and ``lang_score`` from 0 to 1, its share of the odds.

    A text that is null or has no letter is :data:`UNKNOWN` with score 0; so is
    every text when there is no sample.  Of languages that tie, the first by name is taken.
    """
    sent = df.sparkSession.sparkContext.broadcast(samples)
    return with_text_columns(df, lambda texts: _identify(texts, sent.value), "lang_pred string, lang_score double", text, keep)
