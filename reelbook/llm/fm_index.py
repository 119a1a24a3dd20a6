"""A compressed full-text index of word numbers: a Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Bits in 64-bit words with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Ones among the first ``ends`` bits."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Counts how often sequences of up to ``depth`` numbers occur in ``tokens``."""

    def __init__(self, tokens: np.ndarray, depth: int):
        alphabet, text = np.unique(tokens, return_inverse=True)
        order = self._suffix_order(text, depth)
        last = text[order - 1]  # the number before each suffix
        self.first = np.searchsorted(text[order], np.arange(len(alphabet) + 1))
        self.text = text
        self.levels: list[tuple[int, BitRanks, int]] = []
        for shift in range(max(1, int(len(alphabet) - 1).bit_length()) - 1, -1, -1):
            bits = (last >> shift) & 1
            zeros = int(len(bits) - bits.sum())
            self.levels.append((shift, BitRanks(bits), zeros))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        self.starts = self._descend(np.arange(len(alphabet)), np.zeros(len(alphabet), np.int64))

    @staticmethod
    def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes sorted by at least their first ``depth`` + 1 numbers, by doubling."""
        rank, known, size = text.astype(np.int64), 1, len(text)
        while True:
            after = np.zeros(size, np.int64)
            after[:max(0, size - known)] = rank[known:] + 1
            key = rank * (size + 2 + int(rank.max())) + after
            order = np.argsort(key)
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank[order] = new
            known *= 2
            if known > depth or new[-1] == size - 1:
                return order

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(ends)
            ends = np.where((symbols >> shift) & 1, zeros + ones, ends - ones)
        return ends

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Those of ``starts`` whose ``length`` numbers occur at least twice in the text.

        All are searched backwards together; one leaves as soon as its interval holds a
        single suffix, and those that have matched the same numbers take the next step once.
        """
        symbol = self.text[starts + length - 1]
        low, high = self.first[symbol], self.first[symbol + 1]
        alphabet = len(self.starts)
        for back in range(length - 2, -1, -1):
            stay = high - low >= 2
            starts, low, high = starts[stay], low[stay], high[stay]
            steps, step = np.unique(low * alphabet + self.text[starts + back], return_inverse=True)
            ends = np.empty(len(steps), np.int64)
            ends[step] = high  # intervals of equally long matches don't overlap
            lows, symbol = np.divmod(steps, alphabet)
            base = self.first[symbol] - self.starts[symbol]
            low = (base + self._descend(symbol, lows))[step]
            high = (base + self._descend(symbol, ends))[step]
        return starts[high - low >= 2]
