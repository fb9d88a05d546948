"""Words as spans of a byte array: hashes of their bytes, exact comparison, and a hash table.

Words are read eight bytes at a time, all words at once; only words over ``LONG`` bytes are
taken one by one.
"""

from __future__ import annotations

import numpy as np
import xxhash

from sweetledger.llm.textarrays import mix

LONG = 64
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


class Spans:
    """The spans ``start`` to ``end`` of the bytes ``raw``."""

    def __init__(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.raw, self.start, self.length = raw, start, end - start
        padded = np.concatenate([raw, np.zeros(8, np.uint8)])
        self._eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from each place on

    def _chunk(self, which: np.ndarray, at: int) -> np.ndarray:
        """Up to eight bytes of each of these spans from ``at`` on, as a number."""
        return self._eight[self.start[which] + at] & _KEEP[np.minimum(self.length[which] - at, 8)]

    def _bytes(self, which: int) -> bytes:
        return self.raw[self.start[which] : self.start[which] + self.length[which]].tobytes()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        found = mix(self.length.astype(np.uint64) + np.uint64(seed))
        some = np.flatnonzero(self.length <= LONG)
        for at in range(0, LONG, 8):
            some = some[self.length[some] > at]
            if not len(some):
                break
            found[some] = mix(found[some] * np.uint64(0x9E3779B97F4A7C15) ^ self._chunk(some, at))
        for i in np.flatnonzero(self.length > LONG).tolist():
            found[i] = xxhash.xxh3_64_intdigest(self._bytes(i), seed)
        return found

    def same(self, a: np.ndarray, b: np.ndarray, other: Spans | None = None) -> np.ndarray:
        """Whether the bytes of span ``a[i]`` are those of span ``b[i]``, here or in ``other``."""
        other = other or self
        alike = self.length[a] == other.length[b]
        some = np.flatnonzero(alike & (self.length[a] <= LONG))
        for at in range(0, LONG, 8):
            some = some[self.length[a[some]] > at]
            if not len(some):
                break
            equal = self._chunk(a[some], at) == other._chunk(b[some], at)
            alike[some[~equal]] = False
            some = some[equal]
        for i in np.flatnonzero(alike & (self.length[a] > LONG)).tolist():
            alike[i] = self._bytes(a[i]) == other._bytes(b[i])
        return alike

    def first_of_owner(self, owner: np.ndarray) -> np.ndarray:
        """True for one of the equal spans of each owner.

        All spans enter one open-addressed hash table together. A span that finds its place
        taken is compared with the one there byte by byte, and goes on to the next place
        unless the two are equal and have the same owner.
        """
        count = len(self.start)
        size = 1 << (2 * count).bit_length()
        place = (mix(self.hashes() ^ mix(owner.astype(np.uint64))) & np.uint64(size - 1)).astype(np.int64)
        table = np.full(size, -1, np.int32)
        first = np.zeros(count, bool)
        waiting = np.arange(count, dtype=np.int32)
        while len(waiting):
            at = place[waiting]
            free = table[at] < 0
            table[at[free]] = waiting[free]
            held = table[at]
            entered = held == waiting
            first[waiting[entered]] = True
            waiting, held = waiting[~entered], held[~entered]
            waiting = waiting[(owner[waiting] != owner[held]) | ~self.same(waiting, held)]
            place[waiting] = (place[waiting] + 1) & (size - 1)
        return first
