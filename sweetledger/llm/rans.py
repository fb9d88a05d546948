"""Static range asymmetric numeral system over blocks of ids, in numpy.

One frequency table serves all blocks. A block's ids are dealt to many lanes in turn; all lanes
take a step at once and share one stream of 32-bit words. The lanes' states are noted every so
many steps, so a block can be decoded from any of these checkpoints on, several at a time.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

PRECISION = 20
LANES = 1024
STEPS_PER_CHECKPOINT = 256
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)
_P = np.uint64(PRECISION)


@dataclass
class Table:
    """Frequencies that add up to 2 ** PRECISION, at least 1 for every id that occurs."""

    size: np.ndarray
    start: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Table:
        total, whole = max(int(counts.sum()), 1), 1 << PRECISION
        if (counts > 0).sum() > whole:
            raise ValueError("more distinct ids than the table has room for")
        size = np.where(counts > 0, np.maximum(counts * (whole / total), 1), 0).astype(np.int64)
        while size.sum() > whole:  # many rare ids were rounded up; the frequent ones give way
            spare = np.flatnonzero(size > 1)
            most = spare[np.argsort(-size[spare], kind="stable")][: int(size.sum()) - whole]
            size[most] -= np.minimum(size[most] - 1, -(-(int(size.sum()) - whole) // len(most)))
        if counts.any():
            size[np.argmax(counts)] += whole - size.sum()
        return cls(size.astype(np.uint64), (np.cumsum(size) - size).astype(np.uint64))

    def ids_by_slot(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.size), dtype=np.uint32), self.size.astype(np.int64))


def encode(ids: np.ndarray, table: Table) -> tuple[bytes, bytes, bytes]:
    """(words, states, positions) of a block; states and positions hold one entry a checkpoint."""
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, _LOW)
    written, states, positions, count = [], [], [], 0
    for step in reversed(range(steps)):
        now = ids[step * lanes : (step + 1) * lanes]
        size, x = table.size[now], state[: len(now)]
        full = x >= size << np.uint64(63 - PRECISION)
        if full.any():
            written.append(x[full].astype(np.uint32))
            count += len(written[-1])
            x = np.where(full, x >> _WORD, x)
        turns = x // size
        state[: len(now)] = (turns << _P) + (x - turns * size) + table.start[now]
        if step % STEPS_PER_CHECKPOINT == 0:
            states.append(state.copy())
            positions.append(count)
    words = np.concatenate(written[::-1]) if written else np.zeros(0, np.uint32)
    starts = count - np.array(positions[::-1], np.int64)
    held = np.concatenate(states[::-1]) if states else np.zeros(0, np.uint64)
    return words.astype("<u4").tobytes(), held.astype("<u8").tobytes(), starts.astype("<i8").tobytes()


def decode(length: int, block: tuple[bytes, bytes, bytes], table: Table, slots: np.ndarray, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The block's ids from ``checkpoint`` on, up to ``checkpoints`` stretches of them.

    ``length`` is the number of ids in the whole block and ``slots`` is table.ids_by_slot().
    """
    words, held, starts = (np.frombuffer(x, k) for x, k in zip(block, ("<u4", "<u8", "<i8"), strict=True))
    lanes = int(np.clip(length // 64, 1, LANES))
    first, steps = checkpoint * STEPS_PER_CHECKPOINT, -(-length // lanes)
    last = steps if checkpoints is None else min(steps, first + checkpoints * STEPS_PER_CHECKPOINT)
    if first >= last:
        return np.zeros(0, np.uint32)
    state = held[checkpoint * lanes : (checkpoint + 1) * lanes].copy()
    ids, at = np.empty(min(last * lanes, length) - first * lanes, np.uint32), int(starts[checkpoint])
    for step in range(first, last):
        some = min(lanes, length - step * lanes)
        x = state[:some]
        slot = x & np.uint64((1 << PRECISION) - 1)
        now = slots[slot]
        ids[(step - first) * lanes : (step - first) * lanes + some] = now
        x = table.size[now] * (x >> _P) + slot - table.start[now]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << _WORD | words[at : at + len(low)]
        at += len(low)
        state[:some] = x
    return ids


def checksum(*parts: bytes) -> int:
    total = 0
    for part in parts:
        total = zlib.crc32(part, total)
    return total
