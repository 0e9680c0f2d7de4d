"""An FM-index over passages of integer symbols, with search vectorized across passages.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000), and
Claude and Navarro, "The Wavelet Matrix" (SPIRE 2012).
"""

from __future__ import annotations

import numpy as np

from skilltide.llm.arrays import list_offsets, find_run_starts

_LOW_BIT_MASKS = (1 << np.arange(32, dtype=np.int64)) - 1


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the pointerless matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max(initial=1)).bit_length())):
            bits = ((symbols >> shift) & 1).astype(bool)
            padded = np.concatenate((bits, np.zeros(32 - len(bits) % 32, bool)))
            words = np.packbits(padded, bitorder="little").view("<u4")
            # Pack the count of preceding ones above each 32-bit word, so rank needs one lookup.
            blocks = (list_offsets(np.bitwise_count(words))[:-1] << 32) | words
            self._levels.append((shift, blocks, len(bits) - np.count_nonzero(bits)))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before its position) plus its leaf's offset."""
        for shift, blocks, num_zeros in self._levels:
            block = blocks.take(positions >> 5)
            rank1 = (block >> 32) + np.bitwise_count(
                block & _LOW_BIT_MASKS.take(positions & 31)
            )
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> shift) & 1) * (num_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a set of passages, stored without the text or suffix array.

    ``symbols`` holds the concatenated passages, with values starting at 1. A passage that occurs
    more than once in the corpus is passed once and flagged in ``is_duplicate``.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, is_duplicate: np.ndarray
    ):
        text = np.insert(symbols, np.cumsum(lengths), 0)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._repeated = np.packbits(
            np.repeat(is_duplicate, lengths + 1)[suffix_array], bitorder="little"
        )
        symbol_offsets = list_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(symbol_offsets))
        self._first_row = symbol_offsets - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each passage position.

        Lengths below ``threshold`` are reported as 0. Backward search extends a match to the left.
        Once it occurs fewer than two times, the search restarts with its end one position further
        left, as long as a match of ``threshold`` symbols still fits.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        offsets = list_offsets(lengths)
        is_long_enough = lengths >= threshold
        passage_start, end = offsets[:-1][is_long_enough], offsets[1:][is_long_enough]
        start, full_range = end.copy(), np.array([[0], [self._size]])
        row_ranges = full_range.repeat(len(end), axis=1)
        while len(end):
            start -= 1
            symbol = symbols[start]
            row_ranges = self._first_row[symbol] + self._transform.descend(
                symbol, row_ranges
            )
            is_repeated = self._occurs_twice(*row_ranges)
            is_match = is_repeated & (end - start >= threshold)
            match_lengths[start[is_match]] = np.maximum(
                match_lengths[start[is_match]], (end - start)[is_match]
            )
            end = end - ~is_repeated
            start, row_ranges = np.where(is_repeated, start, end), np.where(
                is_repeated, row_ranges, full_range
            )
            is_active = (start > passage_start) & (end - passage_start >= threshold)
            passage_start, start, end, row_ranges = (
                a.compress(is_active, -1)
                for a in (passage_start, start, end, row_ranges)
            )
        return match_lengths

    def _occurs_twice(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        duplicate_bit = (self._repeated.take(low >> 3, mode="clip") >> (low & 7)) & 1
        return high - low + duplicate_bit >= 2


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators get distinct ranks to finish early."""
    separators = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    step = 1
    while True:
        keys = (rank << 32) | np.roll(rank, -step)
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        if len(starts) == len(text):
            return order
        rank[order] = np.repeat(starts, np.diff(starts, append=len(text)))
        step *= 2
