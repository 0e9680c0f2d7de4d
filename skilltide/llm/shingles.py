"""Word shingle sets, and routing keys such that any two similar sets share at least one key.

Each set is hash-partitioned into *parts*, and a part's key is a hash of its index and content. Two
sets that differ in at most ``d`` shingles differ in at most ``d`` parts. So if each emits its first
``d + 1`` keys under one global ordering, they share a key (prefix filtering). Any ordering is
exact; putting non-empty parts first and boilerplate last keeps false-positive candidates rare.

The number of parts depends on the *size class*, the power of two above the set's size. A set also
emits keys for the lower classes that may contain a similar set.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skilltide.llm.arrays import (
    list_offsets,
    mix64,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
)
from skilltide.llm.words import Words

_SPARE_PARTS = 32
_LAST = 63


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text.

    A-Z is lowercased. A text of fewer than ``width`` words is one shingle, unless it has no words.
    """
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_idx = list_parent_indices(counts)
    starts = concat_ranges(words.first[:-1], counts)
    hashes = words.stretch_hasher()(
        starts, np.minimum(starts + width, words.first[text_idx + 1])
    )
    for text_hashes in np.split(hashes, list_offsets(counts)[1:-1]):
        text_hashes.sort()
    distinct = find_run_starts(hashes, text_idx)
    return hashes[distinct], np.bincount(text_idx[distinct], minlength=len(counts))


class Parts:
    """The ``keys`` and ``sizes`` of the parts of a batch of sets, across all their size classes."""

    def __init__(
        self, shingles: np.ndarray, set_sizes: np.ndarray, threshold: Fraction
    ):
        numer = threshold.numerator
        denom = threshold.denominator
        min_match_size = -(-set_sizes * numer // denom)
        max_class, min_class = (
            np.frexp(size)[1] for size in (set_sizes, min_match_size)
        )
        n_classes = np.where(set_sizes > 0, max_class - min_class + 1, 0)
        self._set = list_parent_indices(n_classes)
        size_class = concat_ranges(min_class, n_classes)
        size = set_sizes[self._set]
        # A pair's difference is bounded by the size of its smaller set, which is in this class.
        self._offered = np.minimum(size, 1 << size_class) * (denom - numer) // numer + 1
        self._counts = 2 * ((1 << size_class) * (denom - numer) // numer) + _SPARE_PARTS
        self._edges = list_offsets(self._counts)

        hashes = shingles[concat_ranges(list_offsets(set_sizes)[self._set], size)]
        part_idx = (hashes >> 33).view(np.int64) * np.repeat(self._counts, size) >> 31
        part_idx += np.repeat(self._edges[:-1], size)
        self.sizes = np.bincount(part_idx, minlength=self._edges[-1])
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
        part_ids = concat_ranges(size_class << 40, self._counts).view(np.uint64)
        self.keys = mix64(np.diff(prefix_sums[list_offsets(self.sizes)]) + part_ids)

    def routing_keys(self, freq_ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and their routing keys, given a frequency rank below 63 per key."""
        rank = np.where(self.sizes > 0, freq_ranks, _LAST).astype(np.int64) << 6
        rank |= _LAST - np.minimum(self.sizes, _LAST)
        ordered = np.sort(
            (list_parent_indices(self._counts) << 12 | rank) << 32
            | np.arange(len(rank))
        )
        prefix_idx = (
            ordered[concat_ranges(self._edges[:-1], self._offered)] & 0xFFFFFFFF
        )
        return np.repeat(self._set, self._offered), self.keys[prefix_idx]
