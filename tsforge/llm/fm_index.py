"""A full-text index over word numbers: backward search on wavelet-matrix ranks."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the length compared."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    size, length = len(text), 1
    while True:
        after = np.zeros(size, dtype=np.int64)
        after[:size - length] = rank[length:] + 1
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        fresh = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        rank = np.empty(size, dtype=np.int64)
        rank[order] = fresh
        length *= 2
        if fresh[-1] == size - 1 or length >= size:
            return order


class WaveletMatrix:
    """Counts of a symbol before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 * 8 + 8, dtype=np.uint8)
            packed[:(len(symbols) + 7) // 8] = np.packbits(ones, bitorder="little")
            packed = packed.view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, before, int(len(symbols) - before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        block, rest = at >> 6, (at & 63).astype(np.uint64)
        return before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        start, at = np.zeros(len(at), dtype=np.int64), at.astype(np.int64)
        for bit, packed, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            ones_start, ones_at = self._ones(packed, before, start), self._ones(packed, before, at)
            start = np.where(one, zeros + ones_start, start - ones_start)
            at = np.where(one, zeros + ones_at, at - ones_at)
        return at - start


class FMIndex:
    """Finds phrases in a sequence of positive word numbers."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        text = np.append(text.astype(np.int64), 0)
        order = suffix_order(text)
        self.last = text[order - 1]
        largest = int(text.max())
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.tree = WaveletMatrix(self.last, largest)
        self.size = len(text)
        self.sampled = order % sample_every == 0
        self.sample_row = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase, as ``low:high``. Phrases end at the last column."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        for step in range(phrases.shape[1]):
            going = np.flatnonzero((lengths > step) & (low < high))
            if not len(going):
                break
            word = phrases[going, phrases.shape[1] - 1 - step]
            known = word < len(self.smaller) - 1
            high[going[~known]] = low[going[~known]]
            going, word = going[known], word[known]
            low[going] = self.smaller[word] + self.tree.rank(word, low[going])
            high[going] = self.smaller[word] + self.tree.rank(word, high[going])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of the suffix in each row: step back to the next sampled one."""
        found, steps = np.empty(len(rows), dtype=np.int64), 0
        at, row = np.arange(len(rows)), rows
        while len(at):
            done = self.sampled[row]
            found[at[done]] = self.positions[self.sample_row[row[done]]] + steps
            at, row = at[~done], row[~done]
            word = self.last[row]
            row = self.smaller[word] + self.tree.rank(word, row)
            steps += 1
        return found
