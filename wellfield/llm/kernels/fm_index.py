"""An FM-index over the words of one shard. All operations are vectorized across queries."""

from __future__ import annotations

import numpy as np

from wellfield.llm.kernels.arrays import run_start_mask, lengths_to_offsets


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next level, following the 0 or 1 branch given by ``bits``."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols in a wavelet tree, with sampled suffixes.

    The tree is stored level by level, least significant bit first. This sorts the leaves by symbol,
    so a single traversal yields a symbol's rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._size, self._levels = len(text), []
        bwt = text[suffix_array - 1]
        for bit in range(int(text.max()).bit_length()):
            is_set = bwt & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        Each pattern is the ``lengths`` symbols preceding ``ends``. A negative value denotes a
        symbol that does not occur in the text.
        """
        row_ranges = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step)
                & (row_ranges[1, active] > row_ranges[0, active])
            ]
            symbol = symbols[ends[active] - 1 - step]
            bounds = row_ranges[:, active]
            for bit, level in enumerate(self._levels):
                bounds = level.descend(bounds, symbol >> bit & 1)
            row_ranges[:, active] = bounds * (symbol > 0)
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows``, by LF-mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes.

    ``text`` must end with a zero sentinel that occurs nowhere else.
    """
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, 4)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << bits_per_symbol | np.roll(text, -shift)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = tied_suffixes = suffix_array[rows][order]
        is_group_start = run_start_mask(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows = rows[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array
