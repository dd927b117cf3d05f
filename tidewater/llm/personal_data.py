"""Find personal data by its form, and identifiers of unknown form by the words before them.

E-mail addresses, IP addresses, card and phone numbers have forms of their own.  Others, such
as passport or customer numbers, differ from text to text, but stand where known ones
stand: after "reach me at" or "ssn".  So the known ones are seeds.  Spark collects the one or
two words before each seed and before every other string of digits (the patterns), and
scores patterns and strings in turn: a pattern is as good as the strings that follow it, a
string as good as the patterns that it follows.  Strings after good patterns are reported
as kind ``context``.

Strings are stored and compared by hash, so no personal data is written anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import with_text_columns
from tidewater.llm.steps import stored
from tidewater.llm.words import ALNUM, find_words, slices, whole_windows, window_hashes
from tidewater.session import ship_package, work_dir

FORMED = ("email", "ip", "card", "phone")
#: Times that patterns and strings are scored in turn.
ROUNDS = 3
#: Different identifiers that a pattern must precede, and their least share among the strings after it.
SUPPORT, PRECISION = 3, 0.5
#: Least share of a pattern's occurrences, in all texts, that an identifier follows.
SPECIFIC = 0.2

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Other strings that may identify someone: 6 to 34 characters with four digits or more.
_STRING = re.compile(r"(?<!\w)(?=[A-Za-z._/@+-]{0,30}[0-9])[A-Za-z0-9]++(?:[-._/@+][A-Za-z0-9]++)*+(?: [0-9]++)*+")
_MARKED = re.compile(r"[0-9@]")
#: Characters before a string in which its pattern is looked for.
_REACH = 80
_BITS = 1 << 26

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_STRINGS = "array<struct<start:int,end:int,value:long,seed:boolean,patterns:array<long>>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1, start):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def _is_ip(text: str) -> bool:
    return all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in text.split(".")))


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    return 16 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= sum(c.isdigit() for c in text) <= 15


def formed_spans(text: str) -> list[tuple[str, int, int]]:
    """The personal data that its form gives away, by kind and start; spans of different kinds may overlap."""
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def _other_strings(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Strings with digits that no span of ``taken`` touches."""
    spans, k = sorted((start, end) for _, start, end in taken), 0
    for m in _STRING.finditer(text):
        start, end = m.span()
        while k < len(spans) and spans[k][1] <= start:
            k += 1
        if 6 <= end - start <= 34 and sum(c.isdigit() for c in m[0]) >= 4 and not (k < len(spans) and spans[k][0] < end):
            yield start, end


def _last_patterns(before: list[str]) -> list[list[int]]:
    """Hashes of the last word and of the last two words of each piece of text."""
    words = find_words(pa.array(before, pa.string()), ALNUM)
    ends = words.first[1:]
    one, two = (window_hashes(words.hash, n, seed=n).view(np.int64) for n in (1, 2))
    return [
        ([int(one[end - 1])] if count else []) + ([int(two[end - 2])] if count > 1 else [])
        for end, count in zip(ends.tolist(), words.counts.tolist())
    ]


def _scan(texts: pa.Array) -> list[pa.Array]:
    """The formed spans of every text, and all strings with their patterns."""
    marked = pc.fill_null(pc.match_substring_regex(texts, _MARKED.pattern), False).to_pylist()
    spans: list = [[] for _ in marked]
    strings: list = [[] for _ in marked]
    before: list[str] = []
    for k, text in enumerate(texts.to_pylist()):
        if marked[k]:
            found = formed_spans(text)
            spans[k] = [dict(zip(("kind", "start", "end"), s)) for s in found]
            places = [(s, e, True) for _, s, e in found] + [(s, e, False) for s, e in _other_strings(text, found)]
            for start, end, seed in places:
                strings[k].append({"start": start, "end": end, "value": text[start:end].lower(), "seed": seed})
                before.append(text[max(0, start - _REACH) : start])
    flat = [s for row in strings for s in row]
    values = window_hashes(find_words(pa.array([re.sub(r"\W", "", s["value"]) for s in flat], pa.string()), ALNUM).hash, 1)
    for s, value, patterns in zip(flat, values.view(np.int64).tolist(), _last_patterns(before)):
        s |= {"value": value, "patterns": patterns}
    kinds = [pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("seed", pa.bool_()),
                                 ("patterns", pa.list_(pa.int64()))]))]
    return [pa.array(spans, kinds[0]), pa.array(strings, kinds[1])]


def _count_patterns(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` occurs in all texts.

    Tasks get a bit map of the patterns, of 8 MB at most; what else shares their bits drops
    out in the join.
    """
    place = F.pmod("pattern", F.lit(_BITS))
    rows = patterns.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pattern, {_BITS}) & 63 AS int))")).alias("bits")
    ).toArrow()
    marks = np.zeros(_BITS >> 6, dtype=np.uint64)
    marks[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALNUM)
                for size in (1, 2):
                    found = window_hashes(words.hash, size, seed=size)[whole_windows(words, size)]
                    place = found & np.uint64(_BITS - 1)
                    found = found[(marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)]
                    hashes, counts = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["pattern", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "pattern long, n long")
    return counted.groupBy("pattern").agg(F.sum("n").alias("total"))


def learn_patterns(docs: DataFrame, strings: DataFrame, folder: str) -> DataFrame:
    """Hashes of the patterns that identifiers follow.

    ``strings`` has one row per string and pattern: pattern, value and whether its form
    gives it away.  A pattern is learned if :data:`SUPPORT` different identifiers follow it, if they
    make up :data:`PRECISION` of the different strings after it, and if an identifier follows
    :data:`SPECIFIC` of its occurrences.
    """
    links = stored(strings.groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n")), f"{folder}/links")
    followed = links.groupBy("pattern").agg(F.sum("n").alias("followed"), F.count("*").alias("values")).where(F.col("values") >= SUPPORT)
    total = _count_patterns(docs, followed)
    specific = followed.join(total, "pattern").where(F.col("followed") >= SPECIFIC * F.col("total")).select("pattern")
    links = stored(links.join(specific, "pattern"), f"{folder}/specific")
    belief = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
    scored = links.withColumn("belief", F.lit(0.0))
    for k in range(ROUNDS):
        good = stored(
            scored.groupBy("pattern").agg(F.avg(belief).alias("score"), F.sum(belief).alias("support"))
            .where((F.col("support") >= SUPPORT) & (F.col("score") >= PRECISION)).select("pattern", "score"),
            f"{folder}/patterns-{k}",
        )
        if k < ROUNDS - 1:
            # a string is believed unless all its patterns are wrong
            doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
            values = links.join(good, "pattern").groupBy("value").agg((1 - doubt).alias("belief"))
            scored = links.join(values, "value", "left")
    return good.select("pattern")


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Return ``docs`` with the array ``personal`` of (kind, start, end), in code points, end exclusive.

    Formed spans come first, by kind as in :data:`FORMED` and start, then those of kind
    ``context``.  A null text has none.  ``keep`` lists the columns to return besides, all
    by default; rows may repeat.  An added column replaces one of the same name.
    """
    ship_package(docs.sparkSession)
    folder = work_dir(docs.sparkSession, "personal-data")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "personal"]
    body = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("text").cast("string").alias("text"))
    scanned = with_text_columns(body, _scan, f"personal {_SPANS}, strings {_STRINGS}", keep=["row"])
    scanned = stored(scanned.withColumn("nr", F.monotonically_increasing_id()), f"{folder}/scanned")

    def strings(df: DataFrame) -> DataFrame:
        return df.select("nr", F.explode("strings").alias("s")).select("nr", "s.*").withColumn("pattern", F.explode("patterns"))

    patterns = learn_patterns(docs, strings(scanned), folder)
    unknown = scanned.withColumn("strings", F.filter("strings", lambda s: ~s["seed"]))
    context = F.struct(F.lit("context").alias("kind"), "start", "end")
    found = strings(unknown).join(patterns, "pattern", "left_semi").groupBy("nr").agg(F.array_sort(F.collect_set(context)).alias("more"))
    return scanned.join(found, "nr", "left").select(
        "row.*", F.when(F.col("more").isNull(), F.col("personal")).otherwise(F.concat("personal", "more")).alias("personal")
    )
