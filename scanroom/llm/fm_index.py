"""An FM-index over an integer sequence, based on Ferragina and Manzini (2000).

All query methods are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

from scanroom.llm.batches import sizes_to_offsets

# Patterns per search batch, sized so that the working arrays fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    The input must end with a 0 sentinel that occurs nowhere else.
    """
    n = len(symbols)
    suffix_array = np.arange(n)
    tied_rows = np.arange(n)
    rank = symbols.astype(np.int64)
    base, prefix_len = max(n, int(rank.max()) + 1), 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        keys = rank[tied_suffixes] * base + rank.take(
            tied_suffixes + prefix_len, mode="clip"
        )
        sort_order = np.argsort(keys, kind="stable" if prefix_len > 1 else None)
        keys = keys[sort_order]
        tied_suffixes = tied_suffixes[sort_order]
        is_first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied_rows] = tied_suffixes
        rank[tied_suffixes] = np.maximum.accumulate(tied_rows * is_first[:-1])
        tied_rows = tied_rows.compress(~(is_first[:-1] & is_first[1:]))
        prefix_len = 2 * prefix_len
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, least significant bit first."""

    def __init__(self, symbols: np.ndarray, n_bits: int) -> None:
        self._levels = []
        for level in range(n_bits):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus equal ones before the position.

        If `symbols` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(is_set, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """A substring index over symbols in the range [1, `alphabet`) that does not store the text."""

    def __init__(self, text: np.ndarray, alphabet: int, sample_rate: int = 16) -> None:
        terminated = np.append(text, 0).astype(np.min_scalar_type(alphabet))
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._transform = WaveletTree(
            terminated[suffix_array - 1], (alphabet - 1).bit_length()
        )
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        full_ranges = np.repeat([[0], [len(terminated)]], alphabet, axis=1)
        self._symbol_rows = self._transform.sorted_place(
            full_ranges, np.arange(alphabet)
        )

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the half-open row range of each `symbols[end - length : end]` by backward search.

        Patterns must be non-empty.
        """
        rows = self._symbol_rows.take(symbols[ends - 1], axis=1)
        for batch_start in range(0, len(ends), _SEARCH_BATCH_SIZE):
            active = np.arange(
                batch_start, min(batch_start + _SEARCH_BATCH_SIZE, len(ends))
            )
            for suffix_len in range(2, lengths[active].max() + 1):
                active = active[
                    (lengths[active] >= suffix_len)
                    & (rows[0, active] < rows[1, active])
                ]
                preceding = symbols[ends[active] - suffix_len]
                rows[:, active] = self._transform.sorted_place(
                    rows.take(active, axis=1), preceding
                )
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_done = self._sampled.at(rows)
            positions[pending[is_done]] = (
                self._samples[self._sampled.rank(rows[is_done])] + steps
            )
            pending = pending[~is_done]
            rows = self._transform.sorted_place(rows[~is_done])
            steps += 1
        return positions
