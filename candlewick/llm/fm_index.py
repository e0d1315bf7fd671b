"""A compressed full-text index over sequences of numbers, searched backwards in batches."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank queries on a sequence of numbers from its bits: 1.5 bits for each number and level."""

    def __init__(self, values: np.ndarray, count: int):
        self.levels = max(1, int(count - 1).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = (values >> level & 1).astype(bool)
            padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
            padded[: len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.words.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words))[:-1]]).astype(np.int32))
            self.zeros.append(int(len(bits) - bits.sum()))
            values = np.concatenate([values[~bits], values[bits]])
        self.start = self._descend(np.arange(count), np.zeros(count, dtype=np.int64))

    def _descend(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        for k, (words, before, zeros) in enumerate(zip(self.words, self.before, self.zeros, strict=True)):
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            place = np.where(value >> (self.levels - 1 - k) & 1, zeros + ones, place - ones)
        return place

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs before its ``place``."""
        return self._descend(value, place) - self.start[value]


class FMIndex:
    """Index of several sequences of numbers, for matches of at least ``length`` numbers."""

    def __init__(self, sequences: np.ndarray, sizes: np.ndarray, length: int):
        """``sequences`` holds all sequences one after another, ``sizes`` their lengths."""
        self.length = length
        self.ends = np.cumsum(sizes + 1) - 1
        total, count = int(sizes.sum() + len(sizes)), len(sizes)
        closing = np.zeros(total, dtype=bool)
        closing[self.ends] = True
        _, letters = np.unique(sequences, return_inverse=True)
        self.text = np.zeros(total, dtype=np.int64)
        self.text[~closing] = letters + 1
        # Every closing mark sorts by its place, so no match runs on into the next sequence.
        rank = self.text + count
        rank[closing] = np.arange(count)
        order, span, shallow = self._suffixes(rank, length - 1)
        self.order = order
        symbols = int(self.text.max(initial=0)) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=symbols))[:-1]])
        self.matrix = WaveletMatrix(self.text[order - 1], symbols)
        # Neighbours in suffix order that agree in their first length - 1 numbers form a run.
        later = np.minimum(order + length - 1 - span, total - 1)
        first = np.ones(total, dtype=bool)
        first[1:] = (np.diff(shallow[order]) != 0) | (np.diff(shallow[later]) != 0)
        starts = np.flatnonzero(first)
        run = np.cumsum(first) - 1
        self.run_start, self.run_end = starts[run], np.append(starts[1:], total)[run]

    @staticmethod
    def _suffixes(rank: np.ndarray, depth: int) -> tuple[np.ndarray, int, np.ndarray]:
        """Suffix order by doubling; also the ranks by the longest span not above ``depth``."""
        total, span = len(rank), 1
        _, rank = np.unique(rank, return_inverse=True)
        kept = (1, rank)
        while True:
            key = rank * (total + 1)
            key[: total - span] += rank[span:] + 1
            order = np.argsort(key, kind="stable")
            changes = np.diff(key[order]) != 0
            rank = np.empty(total, dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(changes)])
            span *= 2
            if span <= depth:
                kept = (span, rank)
            if changes.all():
                return order, *kept

    def _extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.smaller[letter]
        return first + self.matrix.rank(letter, low), first + self.matrix.rank(letter, high)

    def match(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stream the indexed sequences, of ``sizes`` numbers, backwards through the index.

        For every stretch of ``length`` numbers, returns its sequence, its start there and the
        interval of suffixes (from, to) that begin with the same numbers. All sequences move one
        number to the left at a time. An interval is first widened to all suffixes that share the
        stretch without its last number and then narrowed by the number on its left.
        """
        streams = np.argsort(-sizes, kind="stable")
        streams = streams[sizes[streams] >= self.length]
        if not len(streams):
            return (np.zeros(0, dtype=np.int64),) * 4
        ends, left = self.ends[streams], sizes[streams]
        low, high = np.zeros(len(streams), dtype=np.int64), np.full(len(streams), len(self.text))
        found = []
        for step in range(1, int(left[0]) + 1):
            active = int(np.searchsorted(-left, -step, side="right"))
            low, high = low[:active], high[:active]
            if step > self.length:
                low, high = self.run_start[low], self.run_end[low]
            low, high = self._extend(low, high, self.text[ends[:active] - step])
            if step >= self.length:
                found.append((streams[:active], left[:active] - step, low, high))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))
