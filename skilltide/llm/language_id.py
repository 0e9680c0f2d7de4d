"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters use the same size and hash
functions and are stored slot by slot, with one bit per language. ANDing an n-gram's slots therefore
gives a bitmask of all languages that contain it. An n-gram is four UTF-8 bytes of the lowercased
text, with ASCII characters other than letters replaced by spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from skilltide.llm.arrays import overlapping_view, iter_value_counts
from skilltide.llm.corpus import (
    Columns,
    iter_chunks,
    map_chunks,
    map_groups,
    map_partitions,
    select_texts,
)
from skilltide.llm.words import SPACE, utf8_bytes
from skilltide.sources.scratch import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
_BLANK_NGRAM = int.from_bytes(b"    ")
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, ordered by descending frequency.

    ``masks[g, slot]`` packs one bit for each of the eight languages in group ``g``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        slot_bits: int = 20,
        min_share: float = 1e-6,
        min_relative_share: float = 0.25,
    ) -> LanguageFilters:
        """Fit the filters on all rows with a non-null ``text`` and ``lang``, including duplicates.

        An n-gram is added to a language's filter if its share of that language's n-grams is at
        least ``min_share``, which bounds the number of entries, and at least ``min_relative_share``
        of its highest share in any language, which filters out quotations and mislabelled rows.
        """
        train_df = labelled.select(
            *(col(name).cast("string") for name in ("lang", "text"))
        ).dropna()
        language_counts = (
            train_df.groupBy("lang").count().orderBy(desc("count"), "lang")
        )
        languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the rows name more than {MAX_LANGUAGES} languages")
        masks = np.zeros((len(languages) // 8 + 1, 1 << slot_bits), np.uint8)
        fill_ratios = np.zeros(len(languages))
        with staged(_count_ngrams(train_df, languages), "grams") as counts:
            ngrams_by_language = _select_typical_ngrams(
                counts, min_share, min_relative_share
            ).groupBy("language")
            build_filter = partial(_build_bloom_filter, slot_bits=slot_bits)
            filters = map_groups(
                ngrams_by_language, build_filter, "language int, bits binary"
            )
            for language, packed in filters.collect():
                bits = np.unpackbits(np.frombuffer(packed, np.uint8))
                masks[language // 8] |= bits << (7 - language % 8)
                fill_ratios[language] = bits.mean()
        return cls(tuple(languages), masks, fill_ratios ** len(_HASH_MULTIPLIERS))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full text.

        Predicts the language whose filter matches the most n-grams after subtracting expected false
        positives. Ties go to the more frequent language. ``score`` is the predicted language's
        share of all corrected counts. Returns ``und`` and 0 if the text is null or has no letters,
        or if no language was fitted.
        """
        predict = partial(
            _predict_languages, self.languages, self.masks, self.false_positive_rates
        )
        return map_chunks(
            select_texts(docs), predict, "doc_id long, lang_pred string, score double"
        )


def _predict_languages(
    languages: tuple[str, ...],
    masks: np.ndarray,
    fp_rates: np.ndarray,
    chunk: pa.RecordBatch,
) -> Columns:
    has_letter = pc.match_substring_regex(chunk["text"], r"\pL").to_numpy(
        zero_copy_only=False
    )
    hits, ngram_counts = _count_filter_hits(chunk["text"], masks)
    corrected = (
        hits[:, : len(languages)] - np.outer(ngram_counts, fp_rates)
    ) / np.maximum(1 - fp_rates, 1e-9)
    votes = np.pad(corrected.clip(0) * has_letter[:, None], ((0, 0), (0, 1)))
    predictions = np.where(has_letter, votes.argmax(axis=1), len(languages))
    return {
        "doc_id": chunk["doc_id"],
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(predictions),
        "score": votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1),
    }


def _count_filter_hits(
    texts: pa.Array, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's filter hit count per language and its total n-gram count."""
    ngrams, row_indices = _extract_ngrams(texts)
    slots = _hash_to_slots(ngrams, masks.shape[1].bit_length() - 1)
    hit_masks = (
        reduce(np.bitwise_and, map(group_masks.take, slots)) for group_masks in masks
    )
    histograms = [
        np.bincount(row_indices << 8 | mask, minlength=256 * len(texts))
        for mask in hit_masks
    ]
    hits = [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    return np.hstack(hits), histograms[0].reshape(-1, 256).sum(axis=1)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all non-blank n-grams as 32-bit integers, along with their row indices."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts), margin=b"   ")
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    ngrams = overlapping_view((data - SPACE) * is_letter + SPACE, np.uint32).copy()
    positions = np.flatnonzero(ngrams != _BLANK_NGRAM)
    return ngrams[positions], np.repeat(
        np.arange(len(texts)), np.diff(positions.searchsorted(offsets))
    )


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    mixed = ngrams ^ (ngrams >> 15)
    return [mixed * multiplier >> (32 - slot_bits) for multiplier in _HASH_MULTIPLIERS]


def _count_ngrams(df: DataFrame, languages: list[str]) -> DataFrame:
    def encode_keys(chunk: pa.RecordBatch) -> np.ndarray:
        language_ids = pc.index_in(
            chunk["lang"], pa.array(languages, chunk["lang"].type)
        )
        ngrams, row_indices = _extract_ngrams(chunk["text"])
        return (language_ids.to_numpy().astype(np.int64) << 32)[row_indices] | ngrams

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, counts in iter_value_counts(map(encode_keys, iter_chunks(batches))):
            yield {"language": keys >> 32, "gram": keys & 0xFFFFFFFF, "uses": counts}

    partial_counts = map_partitions(
        df, count_partition, "language int, gram long, uses long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))


def _select_typical_ngrams(
    counts: DataFrame, min_share: float, min_relative_share: float
) -> DataFrame:
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    share = col("uses") / col("total")
    return (
        counts.join(broadcast(totals), "language")
        .filter(share >= min_share)
        .withColumn("relative", share / F.max(share).over(Window.partitionBy("gram")))
        .filter(col("relative") >= min_relative_share)
        .select("language", "gram")
    )


def _build_bloom_filter(ngrams: pa.Table, slot_bits: int) -> Columns:
    bits = np.zeros(1 << slot_bits, bool)
    bits[
        np.concatenate(
            _hash_to_slots(ngrams["gram"].to_numpy().astype(np.uint32), slot_bits)
        )
    ] = True
    return {"language": ngrams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
