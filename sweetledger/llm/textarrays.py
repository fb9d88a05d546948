"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Words never reach from one text into the next. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
HASHED_AT_ONCE = 1 << 20

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``most_bytes`` of text (one row at least)."""
    sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more entry than texts)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Byte span of each word, and for each text the number of words before it."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(raw: np.ndarray, at: np.ndarray) -> Words:
    inside = ~SPACE[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    heads, tails = at[:-1][filled], at[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start = np.flatnonzero(begins)
    return Words(raw, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


def joined_by_space(words: Words) -> Words:
    """The same words with exactly one byte, a space, after each."""
    lengths = words.end - words.start
    start = np.cumsum(lengths + 1) - lengths - 1
    raw = np.full(int((lengths + 1).sum()), 32, np.uint8)
    raw[spread(start, lengths)] = words.raw[spread(words.start, lengths)]
    return Words(raw, start, start + lengths, words.first)


def spread(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for each of the ranges, end to end."""
    total = int(lengths.sum())
    shift = start - (np.cumsum(lengths) - lengths)
    return np.arange(total) + np.repeat(shift, lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    return ordered[first], np.diff(np.append(first, len(ordered)))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** n modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n + 1, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 << 20:
            _powers[base] = known
    return known


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range, whatever its place."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values))[: len(values)], out=sums[1:])
    back = _power(pow(base, -1, 2**64), len(values))
    return (sums[end] - sums[start]) * back[start]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes; the words are in the order of their places."""
    found = np.empty(len(words.start), np.uint64)
    # Every byte takes several 64-bit numbers on the way, so long input is hashed part by part.
    edges = np.searchsorted(words.start, np.arange(0, len(words.raw) + HASHED_AT_ONCE, HASHED_AT_ONCE)).tolist()
    for a, b in zip(edges, edges[1:], strict=False):
        if a < b:
            start, end = words.start[a:b], words.end[a:b]
            values = _BYTE_VALUES[words.raw[start[0] : end[-1]]]
            found[a:b] = mix(_range_hashes(values, start - start[0], end - start[0], _BYTE_BASE) + (end - start).astype(np.uint64))
    return found


def window_hashes(hashes: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` words from each start on."""
    return mix(_range_hashes(hashes, start, start + length, _WORD_BASE))


def window_starts(words: Words, length: int) -> np.ndarray:
    """Index of every word at which a window of ``length`` words of one text starts."""
    return spread(words.first[:-1], np.maximum(words.counts - length + 1, 0))
