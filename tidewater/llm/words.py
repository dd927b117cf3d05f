"""Word and window hashes of whole Arrow string columns, computed with NumPy.

The operators that compare texts by their words share these functions.  They
work on the UTF-8 bytes of a batch, so no Python object is made for a word.
Memory is a small multiple of the batch's own text; bytes are hashed in pieces
of :data:`PIECE`, which bounds the wide temporary arrays whatever the length
of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time.
PIECE = 1 << 18
#: Bytes of text that operators take from a batch at a time.
SLICE = 4 << 20

#: Bits in the id of a word shingle.
SHINGLE_BITS = 52

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the byte each one counts as."""

    is_word: np.ndarray
    code: np.ndarray

    @classmethod
    def of(cls, separators: bytes, lower: bool) -> Alphabet:
        is_word = np.ones(256, dtype=bool)
        is_word[np.frombuffer(separators, dtype=np.uint8)] = False
        code = np.arange(256, dtype=np.uint64)
        if lower:
            code[65:91] += np.uint64(32)
            is_word[65:91] = is_word[97:123]
        return cls(is_word, mix(code + np.uint64(1)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that near values become unrelated."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Words are runs of anything but a space, tab, line feed, vertical tab, form feed or return.
SPACED = (Alphabet.of(b" \t\n\v\f\r", lower=False), Alphabet.of(b" \t\n\v\f\r", lower=True))
#: Words are runs of digits, letters and non-ASCII characters, in lower case.
ALNUM = Alphabet.of(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown when a longer word needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE + 1)
            self.up, self.down = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)], dtype=np.uint64)
                for b in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order: 64-bit hash, byte range, and first word of each text."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary array's bytes and the offsets of its texts in them; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, or a single longer text."""
    if not batch.num_rows:
        return
    _, at = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def find_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Find and hash the words of every text."""
    data, at = text_bytes(texts)
    inside = alphabet.is_word[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside
    before[at] = False  # a text begins
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[-1] = False
    after[at] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    k = 0
    while k < len(start):
        origin = start[k]
        stop = max(k + 1, int(np.searchsorted(end, origin + PIECE, side="right")))
        piece = slice(origin, end[stop - 1])
        up, down = _POWERS.get(piece.stop - piece.start)
        total = np.zeros(len(up) + 1, dtype=np.uint64)
        np.cumsum(alphabet.code[data[piece]] * up, out=total[1:])
        a, b = start[k:stop] - origin, end[k:stop] - origin
        hashes[k:stop] = (total[b] - total[a]) * down[a]
        k = stop
    return Words(mix(hashes), start, end, np.searchsorted(start, at))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive words, across all texts; see :func:`whole_windows`."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    base = (0xD1B54A32D192ED03 + 2 * seed * 0x632BE59BD9B4E019) & _MASK | 1
    power, width, done, out = hashes if not seed else mix(hashes + np.uint64(seed)), 1, 0, np.zeros(n, dtype=np.uint64)
    while True:
        if size & width:
            out += power[done : done + n] * np.uint64(pow(base, done, 1 << 64))
            done += width
        if done == size:
            return mix(out)
        power = power[:-width] + power[width:] * np.uint64(pow(base, width, 1 << 64))
        width *= 2


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Indices of the first words of windows that lie within one text."""
    text_of = words.text_of
    n = max(0, len(text_of) - size + 1)
    return np.flatnonzero(text_of[:n] == text_of[size - 1 : size - 1 + n])


def shingle_counts(texts: pa.Array, size: int = 5, alphabet: Alphabet = SPACED[1]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word shingles of every text: ids by text, sorted; how often each occurs; where each text's begin.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.  An id has :data:`SHINGLE_BITS` bits, so two shingles of a
    text of 20,000 words share one with a probability below one in a million.
    """
    words = find_words(texts, alphabet)
    counts = words.counts
    full = whole_windows(words, size)
    ids, owner = window_hashes(words.hash, size)[full], words.text_of[full]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            ids = np.r_[ids, window_hashes(words.hash, n, seed=n)[words.first[short]]]
            owner = np.r_[owner, short]
    ids >>= np.uint64(64 - SHINGLE_BITS)
    first = np.arange(len(counts) + 1)
    if len(counts) <= 1 << (64 - SHINGLE_BITS):
        # text and id share one integer, which sorts much faster than two keys
        both = np.sort(owner.astype(np.uint64) << np.uint64(SHINGLE_BITS) | ids)
        owner, ids = both >> np.uint64(SHINGLE_BITS), both & np.uint64((1 << SHINGLE_BITS) - 1)
    else:
        order = np.lexsort((ids, owner))
        owner, ids = owner[order], ids[order]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return ids[at], np.diff(np.r_[at, len(ids)]), np.searchsorted(owner[at], first.astype(owner.dtype))
