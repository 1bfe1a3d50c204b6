"""An FM-index over word keys: finds every occurrence of a phrase without scanning the text."""

from __future__ import annotations

import numpy as np

from marketlens.llm.words import ragged, ranked


def _order(high: np.ndarray, low: np.ndarray, size: int) -> np.ndarray:
    """The order of pairs of numbers below ``size``, packed with their place into one integer if they fit."""
    bits = max(1, (size - 1).bit_length())
    if 3 * bits <= 64:
        b = np.uint64(bits)
        packed = ((high.astype(np.uint64) << b | low.astype(np.uint64)) << b) | np.arange(len(high), dtype=np.uint64)
        packed.sort()
        return (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
    return np.lexsort((low, high))


class WaveletMatrix:
    """Bit vectors of a sequence of symbols, one for each bit of a symbol, that answer ranks in a step per bit."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.ranks, self.zeros, self.bits = [], [], bits
        symbols = symbols.astype(np.int32)
        for level in reversed(range(bits)):
            one = (symbols & np.int32(1 << level)) != 0
            rank = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(one, dtype=np.int32, out=rank[1:])
            self.ranks.append(rank)
            self.zeros.append(len(symbols) - int(rank[-1]))
            symbols = np.concatenate([np.compress(~one, symbols), np.compress(one, symbols)])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol comes before each place."""
        first, last = np.zeros_like(place), place
        for level, rank, zeros in zip(reversed(range(self.bits)), self.ranks, self.zeros):
            one = (symbol >> level & 1).astype(bool)
            a, b = rank[first], rank[last]
            first, last = np.where(one, zeros + a, first - a), np.where(one, zeros + b, last - b)
        return last - first

    def follow(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place and how often it comes before."""
        symbol, first = np.zeros_like(place), np.zeros_like(place)
        for rank, zeros in zip(self.ranks, self.zeros):
            a, b = rank[first], rank[place]
            one = rank[place + 1] > b
            symbol = symbol << 1 | one
            first, place = np.where(one, zeros + a, first - a), np.where(one, zeros + b, place - b)
        return symbol, place - first


_BREAK, _END = 1, 0


class FMIndex:
    """Index of texts given as word keys (2 or more each), whose words lie between ``bounds``.

    A break stands after each text, so no phrase spans two. Every ``step``-th (a
    power of two) position of the sequence keeps its place among the sorted suffixes; others
    are found by walking back to one that does.
    """

    def __init__(self, key: np.ndarray, bounds: np.ndarray, step: int = 8) -> None:
        counts = np.diff(bounds)
        #: Where each text begins in the indexed sequence.
        self.first = bounds[:-1] - bounds[0] + np.arange(len(counts))
        text = np.full(len(key) + len(counts) + 1, _BREAK, np.uint64)
        text[ragged(self.first, counts)] = key
        text[-1] = _END
        self.length = len(text)
        self.alphabet, symbols = ranked(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        suffixes = self._sorted(symbols)
        self.tree = WaveletMatrix(symbols[suffixes - 1], max(1, (len(self.alphabet) - 1).bit_length()))
        self.sampled = (suffixes & (step - 1)) == 0
        self.sample = suffixes[self.sampled]
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])

    def _sorted(self, symbols: np.ndarray) -> np.ndarray:
        """Suffixes in order. Each round sorts by twice as many words, and only suffixes that are still tied."""
        n, covered = self.length, 1
        suffixes = _order(symbols, np.zeros_like(symbols), n)
        rank = self.before[symbols]
        tied = np.flatnonzero(np.diff(self.before)[symbols[suffixes]] > 1)
        while len(tied):
            members = suffixes[tied]
            after = members + covered % n
            after[after >= n] -= n
            a, b = rank[members], rank[after]
            order = _order(a, b, n)
            members, a, b = members[order], a[order], b[order]
            suffixes[tied] = members
            new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            group = np.cumsum(new) - 1
            rank[members] = tied[np.flatnonzero(new)][group]
            tied, covered = tied[np.bincount(group)[group] > 1], covered * 2
        return suffixes

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase. Phrases are rows, filled up on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        live = np.flatnonzero(lengths > 0)
        for column in reversed(range(phrases.shape[1])):
            now = live[lengths[live] > column]
            word = phrases[now, column]
            symbol = np.minimum(np.searchsorted(self.alphabet, word), len(self.alphabet) - 1)
            known = self.alphabet[symbol] == word
            high[now[~known]] = low[now[~known]]
            now, symbol = now[known], symbol[known]
            low[now] = self.before[symbol] + self.tree.rank(symbol, low[now])
            high[now] = self.before[symbol] + self.tree.rank(symbol, high[now])
            live = live[high[live] > low[live]]
        return low, np.where(lengths > 0, high, 0)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence in the ranges: which range, and the position in the sequence."""
        count = np.maximum(high - low, 0)
        which, place = np.repeat(np.arange(len(low)), count), ragged(low, count)
        found, left, steps = np.empty(len(place), np.int64), np.arange(len(place)), 0
        while len(left):
            done = self.sampled[place]
            found[left[done]] = self.sample[self.sample_rank[place[done]]] + steps
            left, place = left[~done], place[~done]
            symbol, before = self.tree.follow(place)
            place, steps = self.before[symbol] + before, steps + 1
        return which, found
