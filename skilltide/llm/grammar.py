"""Re-Pair compression of a sequence of ids.

See Larsson and Moffat, "Off-Line Dictionary-Based Compression" (Proc. IEEE 2000). Each pass
replaces all frequent pairs at once. If two pairs overlap, the more frequent one takes priority.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skilltide.llm.arrays import list_offsets, overlapping_view, value_counts

# Storing a rule costs three symbols, so it only saves space when used at least four times.
_MIN_PAIR_COUNT = 4
_MIN_SAVING = 0.01


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of ids.

    Symbols below ``first_rule`` are literal ids. Symbol ``first_rule + r`` expands to ``rules[r]``.
    ``expansion_lengths[r]`` is the number of ids in the full expansion of rule ``r``, which allows
    any range to be decoded without expanding the symbols before it.
    """

    first_rule: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Compress ``ids`` by replacing pairs until a pass shortens the sequence by 1% or less."""
        sequence = ids.astype(np.uint32)
        first_rule = int(sequence.max(initial=0)) + 1
        rules = np.empty((0, 2), np.uint32)
        lengths = np.ones(first_rule, np.uint32)
        while True:
            prev_length = len(sequence)
            sequence, new_rules = _replace_frequent_pairs(sequence, len(lengths))
            rules = np.concatenate((rules, new_rules))
            lengths = np.concatenate(
                (lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]])
            )
            if prev_length - len(sequence) <= _MIN_SAVING * prev_length:
                return cls(first_rule, rules, lengths[first_rule:], sequence)

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``. The range must lie within the original sequence."""
        lengths = np.concatenate(
            (np.ones(self.first_rule, np.int32), self.expansion_lengths)
        )
        offsets = list_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols[nonterminals] - self.first_rule, axis=0
            ).T
            symbols = np.concatenate((left, right))
            positions = np.concatenate(
                (positions[nonterminals], positions[nonterminals] + lengths[left])
            )
        return ids[start - offsets[first] : stop - offsets[first]]


def _replace_frequent_pairs(
    sequence: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the new sequence and rules, numbered from ``next_symbol``."""
    pairs = overlapping_view(sequence, np.uint64).copy()
    distinct, counts = value_counts(pairs)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    ranked_pairs = np.insert(
        distinct[frequent[np.argsort(counts[frequent], kind="stable")]], 0, 0
    )
    rank = _lookup_pair_ranks(pairs, ranked_pairs)
    # Break ties by position parity, so every other pair is selected in a run of one symbol.
    priority = np.pad(rank << 1, 1)
    priority[1::2] |= 1
    is_selected = (priority[1:-1] > np.maximum(priority[:-2], priority[2:])) & (
        rank > 0
    )
    positions = np.flatnonzero(is_selected)
    saves_space = (
        np.bincount(rank[positions], minlength=len(ranked_pairs)) >= _MIN_PAIR_COUNT
    )
    positions = positions[saves_space[rank[positions]]]
    sequence[positions] = (np.cumsum(saves_space) + (next_symbol - 1))[rank[positions]]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), ranked_pairs[saves_space].view(
        np.uint32
    ).reshape(-1, 2)


def _lookup_pair_ranks(pairs: np.ndarray, ranked_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``ranked_pairs``, or 0 if it is not found.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    bits = len(ranked_pairs).bit_length() + 2

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15) >> (64 - bits)).view(np.int64)

    table = np.zeros(1 << bits, np.int32)
    np.maximum.at(
        table, hash_to_slots(ranked_pairs), np.arange(len(ranked_pairs), dtype=np.int32)
    )
    rank = table.take(hash_to_slots(pairs))
    return rank * (ranked_pairs.take(rank) == pairs)


def pack_bits(values: np.ndarray) -> bytes:
    """Serialize uint32 values as a count, their low 16 bits, and one bit plane per higher bit."""
    values = values.ravel()
    high_bits = range(16, int(values.max(initial=0)).bit_length())
    planes = [np.packbits((values & (1 << bit)) != 0) for bit in high_bits]
    return b"".join([len(values).to_bytes(8, "little"), values.astype("<u2"), *planes])


def unpack_bits(packed: bytes) -> np.ndarray:
    """Deserialize the output of :func:`pack_bits`."""
    count = int.from_bytes(packed[:8], "little")
    values = np.frombuffer(packed, "<u2", count, 8).astype(np.uint32)
    plane_bytes = (count + 7) // 8
    for bit, offset in enumerate(
        range(8 + 2 * count, len(packed), plane_bytes or 1), 16
    ):
        plane = np.unpackbits(
            np.frombuffer(packed, np.uint8, plane_bytes, offset), count=count
        )
        values |= plane.astype(np.uint32) << bit
    return values
