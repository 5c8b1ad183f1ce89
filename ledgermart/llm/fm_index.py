"""An FM-index over one shard's sequence of integer symbols (Ferragina and Manzini, 2000)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgermart.llm.arrays import lengths_to_offsets, run_start_mask


class Matches(NamedTuple):
    """Search results per phrase: the first row, occurrence count and length of the longest matching suffix."""

    rows: np.ndarray
    counts: np.ndarray
    matched: np.ndarray


class FmIndex:
    """Counts and locates phrases in ``symbols``, a sequence of small integers terminated by a unique 0 sentinel.

    Stores the Burrows-Wheeler transform in a wavelet tree and samples the suffix positions that are multiples of
    ``sample_rate``. A *row* is an index into the suffix array. All methods are vectorized over batches of queries.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        suffix_array = build_suffix_array(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._first_row = lengths_to_offsets(np.bincount(symbols))
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, phrases: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> Matches:
        """Run a backward search for each non-empty ``phrases[end - length:end]``.

        Negative values represent symbols that do not occur in the shard.
        """
        rows = np.zeros((2, len(ends)), np.int64)
        match_lengths = np.zeros(len(ends), np.int64)
        active_queries, step = np.arange(len(ends)), 0
        while len(active_queries):
            step += 1
            symbols = phrases[ends[active_queries] - step]
            active_queries = active_queries[symbols >= 0]
            symbols = symbols[symbols >= 0]
            if step == 1:
                row_ranges = self._first_row.take([symbols, symbols + 1])
            else:
                row_ranges = self._first_row[symbols] + self._transform.rank(
                    symbols, rows.take(active_queries, axis=1)
                )
            rows[:, active_queries] = row_ranges
            active_queries = active_queries[row_ranges[0] < row_ranges[1]]
            match_lengths[active_queries] = step
            active_queries = active_queries[lengths[active_queries] > step]
        return Matches(
            rows[0],
            np.where(match_lengths == lengths, rows[1] - rows[0], 0),
            match_lengths,
        )

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active_queries, steps = np.arange(len(rows)), 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[active_queries[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            active_queries = active_queries[~is_sampled]
            rows = self._first_row[symbols] + ranks
            steps = steps + 1
        return positions


class WaveletTree:
    """A balanced wavelet tree, stored as one bit vector per level (Claude et al., 2015)."""

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self._levels: list[RankedBits] = []
        for level in range(max_symbol.bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(max_symbol + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols & (1 << level) != 0)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            is_set = bits.at(positions)
            symbols += is_set * (1 << level)
            positions = bits.descend(positions, is_set)
        return symbols, positions - self._leaf_start[symbols]


class RankedBits:
    """A bit vector with constant-time rank queries, which count the set bits before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._from(positions) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ones_before[(positions >> 6) + 1] - np.bitwise_count(
            self._from(positions)
        )

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions through a stable, zeros-first partition: into the ones where ``is_set``, otherwise the zeros."""
        ranks = self.rank(positions)
        return np.where(is_set, self._zeros + ranks, positions - ranks)

    def _from(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).astype(np.uint64)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = symbols.astype(np.int64)
    tied_rows, step = np.arange(size), 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = rank[suffixes] << 32 | rank.take(suffixes + step, mode="clip")
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied_rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows.compress(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        step = 2 * step
    return suffix_array
