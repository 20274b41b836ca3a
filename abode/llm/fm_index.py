"""A compressed FM-index over word sequences, searched for many sequences at once.

The index holds the Burrows-Wheeler transform of the text in a wavelet matrix
of packed bits. Suffixes are sorted by their first words only, as many as the
longest search needs. ``covered_windows`` runs backward searches for a batch of
sequences in step, so that each NumPy call serves all of them.
"""

from __future__ import annotations

import numpy as np


def _suffix_order(text: np.ndarray, reach: int) -> np.ndarray:
    """Positions of ``text`` sorted by the ``reach`` or more symbols from there on."""
    rank = text.astype(np.int64)
    done = 1
    while True:
        ahead = np.zeros(len(text), np.int64)
        ahead[: max(len(text) - done, 0)] = rank[done:] + 1
        pair = rank * (len(text) + int(text.max(initial=0)) + 2) + ahead
        order = np.argsort(pair)
        done *= 2
        if done >= reach:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], pair[order][1:] != pair[order][:-1])))


class FmIndex:
    """Counts and locates word sequences of up to ``reach`` words among sequences with owners.

    ``text`` holds symbols from 1 with a 0 after each sequence; ``owner`` gives
    the number of each position's document, and the order of the numbers is the
    order of the documents.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, reach: int):
        order = _suffix_order(text, reach)
        symbols = int(text.max(initial=0)) + 1
        self.size = len(text)
        self.before = np.searchsorted(text[order], np.arange(symbols + 1))
        self._build_levels(text[order - 1], symbols)
        low = owner[order].astype(np.int32)
        self._lows = [low]
        while 2 ** len(self._lows) <= self.size:
            half = 2 ** (len(self._lows) - 1)
            self._lows.append(np.minimum(self._lows[-1][:-half], self._lows[-1][half:]))
        self._flat = np.concatenate(self._lows)
        self._at = np.cumsum([0] + [len(x) for x in self._lows[:-1]])
        del self._lows

    def _build_levels(self, column: np.ndarray, symbols: int) -> None:
        self.bits = max(1, int(symbols - 1).bit_length())
        self._words, self._counts, self._zeros = [], [], []
        for level in reversed(range(self.bits)):
            bit = (column >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(64 - len(bit) % 64, bool)), bitorder="little").view(np.uint64)
            self._words.append(packed)
            self._counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64))))
            self._zeros.append(int(len(bit) - bit.sum()))
            column = np.concatenate((column[~bit], column[bit]))
        self._begin = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow each symbol's bits through the levels from position ``at``."""
        for level, (words, counts, zeros) in enumerate(zip(self._words, self._counts, self._zeros, strict=True)):
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(words[block] & mask)
            at = np.where(symbol >> (self.bits - 1 - level) & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges after putting ``symbol`` before what was found so far."""
        both = self._down(np.concatenate((symbol, symbol)), np.concatenate((left, right)))
        shift = self.before[symbol] - self._begin[symbol]
        return both[: len(symbol)] + shift, both[len(symbol) :] + shift

    def least_owner(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The first document in each range that isn't empty."""
        level = np.frexp((right - left).astype(np.float64))[1] - 1
        at = self._at[level]
        return np.minimum(self._flat[at + left], self._flat[at + right - (1 << level)])


def covered_windows(index: FmIndex, text: np.ndarray, first: np.ndarray, count: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Mark every window of ``width`` symbols that an earlier document has as well.

    Sequence i has ``count[i]`` windows, the first of which begins at
    ``first[i]`` in ``text``. Returns a flag per position of ``text``. Unsettled
    windows of a sequence lie between ``low`` and ``high``. A search from the end
    of the last one settles all windows inside its match; one from the end of the
    first window rules out all that hold the mismatch. The side that has taken
    fewer steps goes next.
    """
    found = np.zeros(len(text) + 1, np.int64)
    low, high = first.astype(np.int64), first + count - 1
    begin, document = low.copy(), owner
    spent = np.zeros((2, len(first)), np.int64)
    from_low = np.zeros(len(first), bool)
    at = high + width
    left, right = np.zeros(len(first), np.int64), np.full(len(first), index.size)
    while len(low):
        a, b = index.step(text[at - 1], left, right)
        good = a < b
        good[good] = index.least_owner(a[good], b[good]) < document[good]
        at = at - good
        spent[from_low.astype(int), np.arange(len(low))] += 1
        left, right = np.where(good, a, left), np.where(good, b, right)
        over = ~good | (at == np.where(from_low, low, begin))
        if not over.any():
            continue
        k = np.flatnonzero(over)
        last = np.where(from_low[k], low[k], high[k])
        matched = last + width - at[k] >= width
        np.add.at(found, at[k][matched], 1)
        np.add.at(found, last[matched] + 1, -1)
        up = from_low[k]
        low[k] = np.where(up, np.where(matched, low[k] + 1, at[k]), low[k])
        high[k] = np.where(up, high[k], np.where(matched, at[k] - 1, high[k] - 1))
        from_low[k] = spent[1, k] < spent[0, k]
        at[k] = np.where(from_low[k], low[k], high[k]) + width
        left[k], right[k] = 0, index.size
        keep = low <= high
        if not keep.all():
            low, high, begin, document, at, left, right, from_low = (x[keep] for x in (low, high, begin, document, at, left, right, from_low))
            spent = spent[:, keep]
    return np.cumsum(found[:-1]) > 0
