"""Vectorized words of Arrow text columns.

Texts are scanned as UTF-8 bytes with numpy: both word definitions used here end
words only at ASCII characters, so byte boundaries are character boundaries.  A
word is represented by a 64-bit hash of its bytes and a run of words by a hash
of their hashes, which makes n-gram work a few array passes instead of a Python
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Bytes that separate white-space delimited words: space and the controls 9 to 13.
WHITE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = (_BYTES < 128) & ~np.array([chr(b).isalnum() for b in _BYTES])
_SAME = _BYTES.astype(np.uint64) + np.uint64(1)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes of text handled at once; only a single longer text exceeds it.
PIECE_BYTES = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every pair of bounds; equal content, equal hash."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of consecutive texts ``low`` to ``high`` of a batch.

    ``first[i]:first[i + 1]`` are the words of text ``low + i``; starts and ends are
    byte positions in ``data``, whose texts begin at ``offsets``.
    """

    low: int
    high: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text within this piece."""
        return np.repeat(np.arange(self.high - self.low), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies within one text."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= n)
        return at, range_hashes(self.hashes, at, at + n)


def pieces(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, in pieces of about ``PIECE_BYTES`` bytes.

    ``separators`` marks the bytes that end a word.  With ``lower``, words that differ
    only in the case of ASCII letters hash alike.
    """
    data, offsets = buffers(texts)
    low, values = 0, _LOWER if lower else _SAME
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + PIECE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        part, at = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        word = ~separators[part]
        begin, end = word.copy(), word.copy()
        begin[1:] &= ~word[:-1]
        end[:-1] &= ~word[1:]
        edge = at[:-1][at[:-1] < at[1:]]
        begin[edge] |= word[edge]
        last = at[1:][at[:-1] < at[1:]] - 1
        end[last] |= word[last]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        hashes = range_hashes(values[part], starts, ends)
        yield Words(low, high, part, at, starts, ends, np.searchsorted(starts, at), hashes)
        low = high


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    whole = dict(zip(short.tolist(), range_hashes(words.hashes, words.first[short], words.first[short + 1])))
    at, hashes = words.windows(size)
    bounds = np.searchsorted(at, words.first)
    for i in range(len(n)):
        if i in whole:
            yield np.array([whole[i]])
        else:
            found = np.sort(hashes[bounds[i]:bounds[i + 1]])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def long_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``starts`` and hold ``counts`` members."""
    total = int(counts.sum())
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(total)
