"""Vectorized tokenization of a batch of texts, with words stored as offsets into one byte array."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skilltide.llm.arrays import list_offsets, mix64, overlapping_view, concat_ranges

SPANS = "array<struct<start_word: long, end_word: long, start: long, end: long>>"
SPACE = 0x20
LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are neither a space nor in U+0009 to U+000D."""
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


def utf8_bytes(texts: pa.Array, margin: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with ``margin`` on both sides and return the concatenated bytes and offsets."""
    padding, separator = (
        pa.scalar(value, pa.large_binary()) for value in (margin, b"")
    )
    padded = pc.binary_join_element_wise(
        padding, texts.cast(pa.large_binary()), padding, separator
    )
    offsets = list_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


class Words:
    """A tokenized batch of texts. Words are maximal runs of word bytes, indexed across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at
    ``first[t]``. A *span* is a half-open range of word indices within one text.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ):
        self.data, self._text_edges = utf8_bytes(texts)
        self._inside = is_word(self.data)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self._place(boundaries[0::2] + 1, boundaries[1::2] + 1)

    def cut_before(self, positions: np.ndarray) -> None:
        """Split words at the given byte positions, which must fall inside words."""
        boundaries = (
            np.concatenate((offsets, positions)) for offsets in (self.starts, self.ends)
        )
        self._place(*(np.sort(offsets, kind="stable") for offsets in boundaries))

    def _place(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, self._text_edges)
        self.counts = np.diff(self.first)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.first, word_idx, side="right") - 1

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and their offsets."""
        mask = self._inside.copy()
        mask[self.ends] = True
        data = self.data[mask]
        offsets = list_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = SPACE
        return data, offsets

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        buffers = map(
            pa.py_buffer,
            (list_offsets(self.ends - self.starts), self.data[self._inside]),
        )
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)

    def joined(self, word_idx: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Split ``word_idx`` into groups of the given lengths and join each group's words with spaces."""
        lists = pa.LargeListArray.from_arrays(
            list_offsets(lengths), self.strings().take(word_idx)
        )
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        return self._blocks(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads())
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        block_offsets = concat_ranges(1, n_tail_blocks) * 8
        tail_blocks = self._blocks(
            self.starts[word_idx] + block_offsets, self.ends[word_idx]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + block_offsets.view(np.uint64))
        )
        return mix64(hashes + lengths.view(np.uint64))

    def _blocks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blocks = overlapping_view(
            np.concatenate((self.data, np.zeros(8, np.uint8))), np.uint64
        )
        return blocks[starts] & LOW_BYTES[np.minimum(ends - starts, 8)]

    def stretch_hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps span starts and ends to 64-bit rolling hashes of the words."""
        size = len(self.starts) + 1
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        inverses = np.cumprod(np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(self.hashes() * powers[:-1], out=prefix_sums[1:])
        return lambda starts, ends: mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        )

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each text and return them sorted by start."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(self.text_of(starts)) > 0
        )
        return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]

    def located(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Convert spans to :data:`SPANS` fields: word and code-point offsets within each text."""
        text_idx = self.text_of(starts)
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                self._text_edges[text_idx] + 1,
                self.starts[starts],
                self.ends[ends - 1],
            )
        )
        return {
            "start_word": starts - self.first[text_idx],
            "end_word": ends - self.first[text_idx],
            "start": start - text_start,
            "end": end - text_start,
        }
