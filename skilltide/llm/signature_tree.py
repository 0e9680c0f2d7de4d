"""A signature tree over a collection of sets, with a self-join on a Jaccard threshold.

See Mamoulis, Cheung and Lian, "Similarity Search in Sets and Categorical Data Using the Signature
Tree" (ICDE 2003).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from skilltide.llm.arrays import list_parent_indices

_FANOUT = 4
_BITS_PER_TOKEN = 8
_BITMAP_WORDS_PER_BATCH = 1 << 17


class _Level(NamedTuple):
    """The nodes at one height. ``hidden`` is the most tokens any one set lost to bit collisions."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    hidden: np.ndarray

    def parents(self) -> _Level:
        offsets = np.arange(0, len(self.bitmaps), _FANOUT)
        ufuncs = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _Level(
            *(ufunc.reduceat(values, offsets) for ufunc, values in zip(ufuncs, self))
        )


class SignatureTree:
    """A tree over non-empty, sorted token sets, where each node ORs its children's token bitmaps.

    A token found in only one set cannot add to an overlap and gets no bit, which keeps the upper
    nodes sparse. Sets with the same minimum token, which similar sets usually share, are adjacent.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sets = sets
        sizes = np.array([len(tokens) for tokens in sets])
        _, inverse, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        width = min(is_shared.sum(), _BITS_PER_TOKEN * sizes.max()) // 64 + 1
        shared = is_shared[inverse]
        set_idx = list_parent_indices(sizes)[shared]
        bit_idx = np.cumsum(is_shared)[inverse[shared]] % (64 * width)
        bits = np.zeros((len(sets), 64 * width), bool)
        bits[set_idx, bit_idx] = True
        bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        collisions = np.bincount(set_idx, minlength=len(sets)) - _popcounts(bitmaps)
        self._leaves = np.lexsort((sizes, [tokens[0] for tokens in sets]))
        self._levels = [
            _Level(*(arr[self._leaves] for arr in (bitmaps, sizes, sizes, collisions)))
        ]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def similar_pairs(
        self, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of all sets that meet the threshold and are in different groups.

        The caller may merge ``groups`` in place between yields. Subtrees that then fall within one
        group are pruned, so a near-duplicate cluster is linked without visiting all its pairs.
        """
        root = np.zeros(1, np.int64)
        for left, right in self._descend(
            len(self._levels) - 1, root, root, threshold, groups
        ):
            for a, b in zip(self._leaves[left].tolist(), self._leaves[right].tolist()):
                if groups[a] != groups[b] and _is_similar(
                    self._sets[a], self._sets[b], threshold
                ):
                    yield a, b

    def _descend(
        self,
        height: int,
        left: np.ndarray,
        right: np.ndarray,
        threshold: Fraction,
        groups: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse both sides of the join together, and yield the leaf pairs not pruned."""
        offsets = np.arange(0, len(groups), _FANOUT**height)
        leaf_groups = groups[self._leaves]
        low, high = (
            ufunc.reduceat(leaf_groups, offsets) for ufunc in (np.minimum, np.maximum)
        )
        is_cross_group = np.minimum(low[left], low[right]) < np.maximum(
            high[left], high[right]
        )
        left = left[is_cross_group]
        right = right[is_cross_group]
        is_candidate = _may_be_similar(self._levels[height], left, right, threshold)
        left = left[is_candidate]
        right = right[is_candidate]
        if height == 0:
            yield left, right
            return
        n_children, width = self._levels[height - 1].bitmaps.shape
        left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        left = (left[:, None] * _FANOUT + left_child).ravel()
        right = (right[:, None] * _FANOUT + right_child).ravel()
        valid = (left <= right) & (right < n_children)
        left = left[valid]
        right = right[valid]
        batch_size = _BITMAP_WORDS_PER_BATCH // width + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            yield from self._descend(
                height - 1, left[batch], right[batch], threshold, groups
            )


def _may_be_similar(
    level: _Level, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each node pair's upper bound on Jaccard similarity meets the threshold."""
    overlap = _popcounts(level.bitmaps[left] & level.bitmaps[right])
    overlap += np.minimum(level.hidden[left], level.hidden[right])
    overlap = np.minimum(
        overlap, np.minimum(level.max_size[left], level.max_size[right])
    )
    sizes = np.maximum(level.min_size[left], overlap) + np.maximum(
        level.min_size[right], overlap
    )
    return overlap * threshold.denominator >= (sizes - overlap) * threshold.numerator


def _is_similar(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    overlap = np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a)
    return (
        overlap * threshold.denominator
        >= (len(a) + len(b) - overlap) * threshold.numerator
    )


def _popcounts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
