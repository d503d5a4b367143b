"""A compact bigram trie whose levels are read in place from one buffer.

Level one holds the words, level two each word's preceding words.  Both are
Elias-Fano sequences: low bits packed side by side, high bits in unary, so that
any entry is found by counting ones.  Pointers from a word to its contexts are a
third such sequence.  Contexts are stored relative to their word, which keeps
the whole level ascending; a lookup is a successor search inside the word's own
range.  Every context has a 16-bit code for its smoothed log probability.

The buffer can be bytes, an Arrow buffer or a mapped file.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_CONTEXT_BITS = np.uint64(32)
_MASKS = [(np.uint64(w), np.uint64((1 << w) - 1)) for w in (32, 16, 8, 4, 2, 1)]


class EliasFano:
    """An ascending sequence of unsigned 64-bit integers."""

    def __init__(self, head: np.ndarray, lows: np.ndarray, highs: np.ndarray, ranks: np.ndarray) -> None:
        self.n, self.low_bits = int(head[0]), int(head[1])
        self.arrays = (head, lows, highs, ranks)

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        at = np.arange(n, dtype=np.uint64)
        lows = np.zeros(n * bits // 64 + 2, np.uint64)
        low, place = values & np.uint64((1 << bits) - 1), at * np.uint64(bits)
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        np.bitwise_or.at(lows, word, low << shift)
        over = shift > 0
        np.bitwise_or.at(lows, word[over] + 1, low[over] >> (np.uint64(64) - shift[over]))
        place = (values >> np.uint64(bits)) + at
        highs = np.zeros(int(place[-1]) // 64 + 1 if n else 1, np.uint64)
        np.bitwise_or.at(highs, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        ones = np.bitwise_count(highs).astype(np.uint64)
        return cls(np.array([n, bits], np.uint64), lows, highs, np.cumsum(ones, dtype=np.uint64) - ones)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The entries at ``i``: the i-th one of the unary part, then the packed low bits."""
        _, lows, highs, ranks = self.arrays
        i = i.astype(np.uint64)
        word = np.searchsorted(ranks, i, side="right") - 1
        left, x, at = i - ranks[word], highs[word], np.zeros(len(i), np.uint64)
        for width, mask in _MASKS:
            below = np.bitwise_count(x & mask).astype(np.uint64)
            skip = left >= below
            left, x, at = left - below * skip, np.where(skip, x >> width, x), at + width * skip
        high = word.astype(np.uint64) * np.uint64(64) + at - i
        if not self.low_bits:
            return high
        place = i * np.uint64(self.low_bits)
        word, shift = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        rest = np.where(shift > 0, lows[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
        return high << np.uint64(self.low_bits) | (lows[word] >> shift | rest) & np.uint64((1 << self.low_bits) - 1)

    def successor(self, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place in ``[low, high)`` with an entry of at least the value, else ``high``."""
        low, high = low.astype(np.int64), high.astype(np.int64)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = self[middle] < values[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        return low


class BigramTrie:
    """Smoothed log probabilities of words after other words."""

    def __init__(self, buffer) -> None:
        sizes = np.frombuffer(buffer, np.int64, 14)
        starts = 8 * (14 + np.concatenate([[0], np.cumsum(sizes)]))
        arrays = [np.frombuffer(buffer, np.uint64, n, at) for n, at in zip(sizes.tolist(), starts.tolist())]
        self.words, self.pointers, self.contexts = (EliasFano(*arrays[i:i + 4]) for i in (0, 4, 8))
        self.codes, (self.least, self.step) = arrays[12].view(np.uint16), arrays[13].view(np.float64)

    @staticmethod
    def build(words: np.ndarray, contexts: np.ndarray, logs: np.ndarray) -> bytes:
        """From (word hash, 32-bit context hash) pairs in ascending order, each once, and their log probabilities."""
        first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.empty(0, np.int64)
        number = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(words))))
        least, most = (logs.min(), logs.max()) if len(logs) else (0.0, 0.0)
        step = (most - least) / 65535 or 1.0
        codes = np.zeros(-(-len(logs) // 4) * 4, np.uint16)
        codes[:len(logs)] = np.rint((logs - least) / step)
        levels = [words[first], np.append(first, len(words)).astype(np.uint64), number << _CONTEXT_BITS | contexts.astype(np.uint64)]
        arrays = [*[a for level in levels for a in EliasFano.build(level).arrays], codes.view(np.uint64),
                  np.array([least, step]).view(np.uint64)]
        return b"".join([np.array([len(a) for a in arrays], np.int64).tobytes(), *[a.tobytes() for a in arrays]])

    def logs(self, words: np.ndarray, contexts: np.ndarray, otherwise: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The pairs' log probabilities; ``otherwise`` gives those of the places without an entry."""
        out, n = np.empty(len(words)), self.words.n
        distinct, of = np.unique(words, return_inverse=True)
        at = self.words.successor(distinct, np.zeros(len(distinct)), np.full(len(distinct), n))
        known = at < n
        known[known] = self.words[at[known]] == distinct[known]
        low, high = np.zeros((2, len(distinct)), np.int64)
        low[known], high[known] = self.pointers[at[known]], self.pointers[at[known] + 1]
        target = at[of].astype(np.uint64) << _CONTEXT_BITS | contexts.astype(np.uint64)
        place = self.contexts.successor(target, low[of], high[of])
        found = place < high[of]
        found[found] = self.contexts[place[found]] == target[found]
        out[found] = self.least + self.step * self.codes[place[found]]
        out[~found] = otherwise(np.flatnonzero(~found))
        return out
