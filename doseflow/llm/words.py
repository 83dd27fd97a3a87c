"""Vectorised word hashing over whole Arrow text columns.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return). Hashes are 64-bit and built from running sums, so the hash of any run
of bytes or words costs two lookups, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from doseflow.llm.common import text_array

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base & _MASK, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, grown on demand."""

    size = 0

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > cls.size:
            cls.size = max(size, 1 << 20)
            cls.up = _power_table(_BASE, cls.size)
            cls.down = _power_table(pow(_BASE, -1, 1 << 64), cls.size)
        return cls.up, cls.down


class RunningHash:
    """Hashes of any run ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = _Powers.upto(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every run of ``width`` values, by start position."""
        n = max(0, len(self._sums) - width)
        return mixed((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class Words:
    """The words of a column of texts; ``bounds[i]:bounds[i + 1]`` are text i's."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(column: pa.Array) -> Words:
    """Locate and hash every word of every text; null texts have none."""
    texts = text_array(column)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = RunningHash(_BYTES[data]).runs(starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))
