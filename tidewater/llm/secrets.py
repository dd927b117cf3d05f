"""Find credentials in whole texts: by their form, and by how badly a tokenizer compresses them.

Named assignments, cloud access keys and long hexadecimal strings have a form
of their own.  Any other random string gives itself away by its tokens: a
vocabulary learned from text covers words with few tokens but needs one for
every character or two of a random string.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import with_text_columns
from tidewater.llm.memory import held
from tidewater.llm.bpe import WORD

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may be random: long runs without white space or punctuation.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Fewer characters than this for each token mark a random string.
CHARS_PER_TOKEN = 2.3
#: The same for strings without a digit, as rare compound words come close to the limit above.
LETTERS_PER_TOKEN = 2.2

#: Strings that look random but are no secrets: UUIDs, and digests that are named as such.
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
DIGEST_NAME = re.compile(r"(md5|sha-?(1|224|256|384|512)|checksum|digest|commit|etag|integrity)\W{0,3}$", re.IGNORECASE)
DIGEST = re.compile(r"([0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}|sha\d+-[A-Za-z0-9+/=]+)")

#: A text without a match of this has no span of any kind: every pattern but ASSIGN needs a run of 20 characters.
MAYBE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|[A-Za-z0-9+/_=-]{20}"""


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Read a tiktoken rank file, which has a fixed size, and send it to the executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORD, mergeable_ranks=merges, special_tokens={})


def _is_random(text: str, start: int, end: int, encoding: tiktoken.Encoding) -> bool:
    run = text[start:end]
    if not any(c.isalpha() for c in run):
        return False
    if UUID.fullmatch(run) or DIGEST.fullmatch(run) and DIGEST_NAME.search(text, max(0, start - 20), start):
        return False
    limit = CHARS_PER_TOKEN if any(c.isdigit() for c in run) else LETTERS_PER_TOKEN
    return len(run) < limit * len(encoding.encode_ordinary(run))


def find_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """All spans of one text as (start, kind, end), sorted; positions count characters, the end is exclusive."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    formed = sorted((s, e) for s, _, e in spans)
    k = 0
    for m in RUN.finditer(text):
        while k < len(formed) and formed[k][1] <= m.start():
            k += 1
        if not (k < len(formed) and formed[k][0] < m.end()) and _is_random(text, m.start(), m.end(), encoding):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def scan_secrets(df: DataFrame, ranks: Broadcast, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) for each text, by start, then in the order of :data:`KINDS`.

    A null or empty text has an empty array.  Spans of different kinds may
    overlap; a random string is reported only outside the other kinds.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = held("secrets", ranks.value, lambda: _encoding(ranks.value))
        flagged = pc.fill_null(pc.match_substring_regex(texts, MAYBE), False)
        found = [find_spans(t, encoding) for t in texts.filter(flagged).to_pylist()]
        kinds, starts, ends, offsets, k = [], [], [], [0], 0
        for hit in flagged.to_pylist():
            if hit:
                for start, kind, end in found[k]:
                    kinds.append(KINDS[kind])
                    starts.append(start)
                    ends.append(end)
                k += 1
            offsets.append(len(kinds))
        fields = [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, names=["kind", "start", "end"]))]

    return with_text_columns(df, compute, "secrets array<struct<kind:string,start:int,end:int>>", text, keep)


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets``, overlapping ones together, by ``mark`` in the text; drop ``secrets``."""
    start = {"at": F.lit(1), "out": F.lit("")}
    state = F.struct(*[v.alias(k) for k, v in start.items()])

    def cut(s, x):
        # a span that begins inside the one before only prolongs it
        fresh = x["start"] + 1 >= s["at"]
        between = F.substring(F.col(text), s["at"], x["start"] + 1 - s["at"])
        return F.struct(
            F.greatest(s["at"], x["end"] + 1).alias("at"),
            F.when(fresh, F.concat(s["out"], between, F.lit(mark))).otherwise(s["out"]).alias("out"),
        )

    def finish(s):
        return F.concat(s["out"], F.substring(F.col(text), s["at"], F.length(text)))

    clean = F.aggregate("secrets", state, cut, finish)
    return df.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).drop("secrets")
