"""A compressed full-text index over sequences of word numbers."""

from __future__ import annotations

import numpy as np

DEPTH = 64  # symbols by which suffixes are sorted; patterns may be as long


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first ``DEPTH`` symbols, by prefix doubling."""
    rank, span = text.astype(np.int64), 1
    while True:
        if span < DEPTH:
            after = np.zeros(len(rank), np.int64)
            after[:-span] = rank[span:] + 1
            rank = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        fresh = np.append(False, ordered[1:] != ordered[:-1])
        if span * 2 >= DEPTH or fresh.sum() == len(rank) - 1:
            return order
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(fresh)
        span *= 2


class WaveletTree:
    """Occurrences of any symbol before any position, in one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for level in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.append(0, np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64))
            zeros = len(bits) - int(bits.sum())
            self.levels.append((level, words, before, zeros))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = np.zeros(size, np.int64)
        self.first = self._walk(np.arange(size), np.zeros(size, np.int64))

    def _walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, words, before, zeros in self.levels:
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            places = np.where(symbols >> level & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._walk(symbols, places) - self.first[symbols]


class FmIndex:
    """Backward search over weighted sequences.

    ``text`` holds word numbers from 1, each sequence closed by a 0; ``weights``
    says how often each position's sequence occurs.
    """

    def __init__(self, text: np.ndarray, weights: np.ndarray):
        self.text, size = text, int(text.max()) + 1
        order = sort_suffixes(text)
        self.weight = np.append(0, np.cumsum(weights[order]))
        self.smaller = np.append(0, np.cumsum(np.bincount(text, minlength=size)))[:-1]
        self.tree = WaveletTree(text[order - 1], size)

    def repeated_from(self, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each end, the start of the longest stretch before it that occurs twice.

        Stretches do not reach beyond ``limits``.
        """
        starts = ends.copy()
        live = np.flatnonzero(starts > limits)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.text), np.int64)
        while len(live):
            symbol = self.text[starts[live] - 1]
            places = self.tree.rank(np.tile(symbol, 2), np.concatenate([low, high])) + np.tile(self.smaller[symbol], 2)
            low, high = places[: len(live)], places[len(live) :]
            again = self.weight[high] - self.weight[low] > 1
            starts[live[again]] -= 1
            again &= starts[live] > limits[live]
            live, low, high = live[again], low[again], high[again]
        return starts


def repeated_windows(index: FmIndex, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """For every position of the text, whether the window there occurs twice.

    Only windows within the sequences ``starts`` to ``ends`` are looked at. The
    search takes the longest repeated stretch before an end. The word that stops
    it belongs to a short stretch that occurs once; no window around that
    stretch can repeat, so the search goes on with ends inside it.
    """
    marks = np.zeros(len(index.text) + 1, np.int64)
    ends = ends.copy()
    live = np.flatnonzero(ends - starts >= width)
    while len(live):
        end, limit = ends[live], starts[live]
        start = index.repeated_from(end, limit)
        long = end - start >= width
        np.add.at(marks, start[long], 1)
        np.add.at(marks, end[long] - width + 1, -1)
        more = start > limit
        live, end, stop = live[more], end[more], start[more] - 1
        following, open_ = end - 1, np.arange(len(live))
        reach = 2
        while len(open_):
            tried = np.minimum(stop[open_] + reach, end[open_])
            single = (tried == end[open_]) | (index.repeated_from(tried, stop[open_]) > stop[open_])
            following[open_[single]] = tried[single] - 1
            open_ = open_[~single]
            reach *= 2
        ends[live] = following
        live = live[following - starts[live] >= width]
    return np.cumsum(marks[:-1]) > 0
