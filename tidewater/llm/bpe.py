"""Byte-pair encoding of whole texts to exact token ids, and back.

A text's encoding has one property that makes it computable from left to
right: every prefix of a word has exactly one possible last token.  It is the
token that ends there and may stand after the last token of what precedes it.
An automaton over the vocabulary finds the tokens that end at each byte, a
test of the merge ranks tells whether two tokens may be neighbours, and the
back-pointers from the word's end give its tokens.  The time is linear in the
length of a word, however long it is.

Vocabularies are files of the ``tokenizers`` library: a byte-level BPE model
with its merges and added tokens.  They are read on the driver, since they
have a fixed size of a few megabytes, and sent to the executors once.
"""

from __future__ import annotations

import json
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.batches import with_text_columns
from tidewater.llm.memory import Remembered, held

#: How byte-level models cut a text into words before merging.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The latest encoded words that a Python worker remembers, and tested pairs of tokens.
REMEMBERED = 120_000
#: Longer words are not remembered.
REMEMBERED_LENGTH = 64

_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the files: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of every token by id, added tokens included."""
    letters = _byte_letters()
    ids: dict[str, int] = spec["model"]["vocab"]
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = [b""] * (1 + max([*ids.values(), *added.values()]))
    for token, i in ids.items():
        out[i] = bytes(letters[c] for c in token)
    for token, i in added.items():
        out[i] = token.encode("utf-8")
    return out


class Encoder:
    """One vocabulary, ready to encode."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        ids: dict[str, int] = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = token_bytes(spec)
        size = len(self.bytes_of)
        self.added = {t: np.array([i], dtype="<u4").tobytes() for t, i in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.find_words = regex.compile(WORD).findall

        self.rank: dict[tuple[int, int], int] = {}
        self.made_at = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            if self.parts[whole] is None:
                self.parts[whole], self.made_at[whole] = pair, rank
        self.pairs = Remembered(lambda pair: self._stay_apart(pair >> 32, pair & 0xFFFFFFFF), REMEMBERED)
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        reachable = [True] * size
        for i in sorted(ids.values(), key=self.made_at.__getitem__):
            if self.parts[i] is not None:
                left, right = self.parts[i]
                reachable[i] = reachable[left] and reachable[right] and self._stay_apart(left, right, self.made_at[i])
            if reachable[i]:
                self.automaton.add_word(self.bytes_of[i].decode("latin-1"), (i, len(self.bytes_of[i])))
        self.automaton.make_automaton()
        self.words = Remembered(self._pack, REMEMBERED)

    def _pack(self, word: str) -> bytes:
        return array("I", self.encode_word(word.encode("utf-8"))).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        """Token ids of a text without added tokens."""
        words = self.words
        return b"".join([words[w] if len(w) <= REMEMBERED_LENGTH else self._pack(w) for w in self.find_words(text)])

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at one edge of a token while it is merged, each with the rank that ends it."""
        known = self.edges.get((token, side))
        if known is None:
            known, piece, end = [(token, _NEVER)], token, _NEVER
            while self.parts[piece] is not None:
                piece, end = self.parts[piece][side], self.made_at[piece]
                known.append((piece, end))
            self.edges[token, side] = known
        return known

    def _stay_apart(self, left: int, right: int, before: int = _NEVER) -> bool:
        """Whether no merge joins a piece of ``left`` to one of ``right`` before rank ``before``.

        Of two merges of one rank the left one comes first.
        """
        rank = self.rank.get
        rights = self._edge(right, 0)
        for a, a_end in self._edge(left, 1):
            for b, b_end in rights:
                r = rank((a, b))
                if r is not None and r < a_end and r <= b_end and r < before:
                    return False
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word by the unique last token of each prefix."""
        last: list[int] = [-1] * (len(word) + 1)
        pairs, bytes_of = self.pairs, self.bytes_of
        for end, (token, size) in self.automaton.iter(word.decode("latin-1")):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                if not pairs[before << 32 | token]:
                    continue
            last[end] = token
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at -= len(bytes_of[last[at]])
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        if not any(t in text for t in self.added):
            return self._encode_plain(text)
        return b"".join(self.added.get(p) or self._encode_plain(p) for p in self.split_added.split(text))


def decode(ids: bytes, bytes_of: list[bytes]) -> str:
    """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file on the driver and send it to the executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, vocabulary: Broadcast, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``: each text's ids as binary of little-endian 32-bit integers.

    A null or empty text has no ids, an empty binary.  The strings of added
    tokens in a text get their own ids.  Works on text of any length.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        encode = held("bpe", ("encoder", vocabulary.value), lambda: Encoder(vocabulary.value)).encode
        return [pa.array([encode(t) if t else b"" for t in texts.to_pylist()], pa.binary())]

    return with_text_columns(df, compute, "token_ids binary", text, keep)


def decode_texts(df: DataFrame, vocabulary: Broadcast, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the text of each row's token ids; null or no ids give an empty text."""
    def compute(packed: pa.Array) -> list[pa.Array]:
        bytes_of = held("bpe", ("decoder", vocabulary.value), lambda: token_bytes(json.loads(vocabulary.value)))
        return [pa.array([decode(b, bytes_of) if b else "" for b in packed.to_pylist()], pa.string())]

    return with_text_columns(df, compute, "decoded string", ids, keep, kind="binary")
