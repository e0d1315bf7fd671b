"""A suffix array over numbered words, searched for all suffixes of another text at once."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The suffixes of ``words`` that start at ``starts``, sorted by up to ``depth`` words.

    Words are positive numbers. A 0 ends a text: suffixes are compared no further than that, and
    nothing matches it.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, depth: int):
        self.words = np.append(words, np.zeros(depth + 1, words.dtype))
        self.order = starts.copy()
        # Suffixes that are equal so far form a group; each round splits the groups by one more word.
        tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        for at in range(depth):
            suffix = self.order[tied]
            word = self.words[suffix + at]
            sort = np.lexsort((word, group))
            self.order[tied], word, group = suffix[sort], word[sort], group[sort]
            group = np.cumsum(np.append(0, (group[1:] != group[:-1]) | (word[1:] != word[:-1])))[: len(tied)]
            open_ = (np.bincount(group)[group] > 1) & (word != 0)
            tied, group = tied[open_], group[open_]
            if not len(tied):
                break

    def _first(self, low: np.ndarray, high: np.ndarray, at: int, word: np.ndarray) -> np.ndarray:
        """Binary search in each interval: the first suffix whose word ``at`` is ``word`` or above."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            below = self.words[self.order[middle] + at] < word[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    def match(self, words: np.ndarray, starts: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, ...]:
        """Search every suffix of ``words`` that starts at ``starts``; texts in it end with a 0.

        Returns, for each, the interval (low, high) of suffixes that share its first ``window``
        words, the length of its longest match and that match's interval. Intervals may be empty.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        length = np.zeros(len(starts), np.int64)
        shared = np.zeros((2, len(starts)), np.int64)
        live, at = np.arange(len(starts)), 0
        while len(live):
            word = words[starts[live] + at]
            live, word = live[word > 0], word[word > 0]
            first = self._first(low[live], high[live], at, word)
            last = self._first(first, high[live], at, word + 1)
            found = first < last
            live, at = live[found], at + 1
            low[live], high[live], length[live] = first[found], last[found], at
            whole = live[window[live] == at]
            shared[:, whole] = low[whole], high[whole]
        return *shared, length, low, high

    def places(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all suffixes in the intervals, and the number of the interval of each."""
        sizes = high - low
        which = np.repeat(np.arange(len(low)), sizes)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.order[low[which] + offset], which
