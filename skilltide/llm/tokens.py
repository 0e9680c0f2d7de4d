"""Encode chunks of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice, product
from string import printable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skilltide.llm.arrays import list_offsets, concat_ranges
from skilltide.llm.words import SPACE, Words
from skilltide.sources.files import Files

_CHUNKS_PER_LOOKUP = 16
_MAX_REMEMBERED = 800_000
_WORDS_PER_CALL = 256
_NEW_WORDS_PER_BATCH = 1 << 13

Encoded = tuple[np.ndarray, np.ndarray]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition so that it can be serialized with the tasks."""
    return Files(spark, path).read_text(path)


class Encoder:
    """Produces the same ids as tokenizing whole texts, without adding special tokens.

    Most words in a corpus repeat. If a probe shows that tokenization never depends on context
    across whitespace or a letter-to-punctuation boundary, each distinct word's ids are cached.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's own cache is per thread and outlives the thread, so it would grow each task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "|".join(
            re.escape(token.content) for token in added_tokens
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items() if suffix else ()
        self._word_ends = np.array(
            [n for token, n in vocabulary if token.endswith(suffix)], int
        )
        self._forget()
        probe = pa.array([f"a{x}{y}s{x}1 " for x, y in product(printable, " \n.'a1")])
        by_word = next(self._by_word([probe]))
        by_text = self._whole(probe.to_pylist())
        self._words_are_independent = all(map(np.array_equal, by_word, by_text))

    def encode(
        self, chunks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk with the token ids of its ``text`` column and the count per text."""
        chunks = iter(chunks)
        while group := list(islice(chunks, _CHUNKS_PER_LOOKUP)):
            splittable = [self._is_divisible(chunk["text"]) for chunk in group]
            by_word = self._by_word(
                [c["text"] for c, split in zip(group, splittable) if split]
            )
            for chunk, split in zip(group, splittable):
                yield chunk, *(
                    next(by_word) if split else self._whole(chunk["text"].to_pylist())
                )

    def _is_divisible(self, texts: pa.Array) -> bool:
        if self._words_are_independent and self._added_tokens:
            return not pc.any(
                pc.match_substring_regex(texts, self._added_tokens)
            ).as_py()
        return self._words_are_independent

    def _whole(self, texts: list[str]) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _by_word(self, columns: list[pa.Array]) -> Iterator[Encoded]:
        if len(self._known) > _MAX_REMEMBERED:
            self._forget()
        words, offsets_per_column = zip(*map(_pretokenize, columns))
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, *words]).dictionary_encode()
        self._known, indices = (
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy()[n_cached:],
        )
        pa.default_memory_pool().release_unused()
        new_encodings = [
            self._encode_words(self._known[i : i + _NEW_WORDS_PER_BATCH])
            for i in range(n_cached, len(self._known), _NEW_WORDS_PER_BATCH)
        ]
        self._ids, self._counts = map(
            np.concatenate, zip((self._ids, self._counts), *new_encodings)
        )
        starts = list_offsets(self._counts)
        for offsets in offsets_per_column:
            word_idx, indices = np.split(indices, [offsets[-1]])
            counts = self._counts[word_idx]
            yield self._ids[concat_ranges(starts[word_idx], counts)], np.diff(
                list_offsets(counts)[offsets]
            )

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode alphabetic words in bulk, as their ids mark word ends, and others individually."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(alpha_words), _WORDS_PER_CALL)
        ids, _ = self._whole(
            [" ".join(alpha_words[i : i + _WORDS_PER_CALL]) for i in batch_starts]
        )
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(ends) != len(alpha_words):
            return self._whole(words.to_pylist())
        other_ids, other_counts = self._whole(words.filter(~is_alpha).to_pylist())
        counts = np.concatenate((np.diff(ends, prepend=0), other_counts))
        order = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )
        token_idx = concat_ranges(list_offsets(counts)[order], counts[order])
        return np.concatenate((ids, other_ids))[token_idx], counts[order]

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids, self._counts = np.empty(0, np.uint32), np.empty(0, np.int64)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and the index of each text's first word.

    Words are also split between an ASCII letter and common punctuation that follows it.
    """
    words = Words(texts)
    lowercased = words.data[:-1] | 0x20
    next_byte = words.data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    words.cut_before(
        np.flatnonzero(is_letter & (next_byte > SPACE) & (next_byte < ord("0"))) + 1
    )
    return words.strings(), words.first
