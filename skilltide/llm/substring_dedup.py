"""Substring deduplication: remove long repeated word sequences using one FM-index per shard.

Searching every shard for every document would take quadratic time, so data is sharded by content.
A window's *anchor* is the minimum hash of its short word n-grams (a minimizer), and consecutive
windows with the same anchor form a *passage*. Equal windows have equal anchors, so each passage
of a document is routed to the only shard in which its windows can recur:

1. Represent each passage as a narrow row. Passages with a unique anchor need no search.
2. Count identical passages, and fetch the words of only one copy of each.
3. Index each shard's passages, and report where their matching statistics reach the window size.
4. Join the intervals back to all copies, and remove them from the documents.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    min_by,
    pmod,
    struct,
)

from skilltide.llm.arrays import (
    list_offsets,
    from_lists,
    list_parent_indices,
    concat_ranges,
    find_run_starts,
    to_lists,
    to_structs,
)
from skilltide.llm.corpus import (
    Columns,
    map_chunks,
    map_groups,
    select_texts,
    with_texts,
)
from skilltide.llm.fm_index import FMIndex
from skilltide.llm.skew import skew_aware_join, with_key_aggregates
from skilltide.llm.words import SPANS, Words
from skilltide.sources.scratch import materialize, staged

_ANCHOR_WORDS = 8
_LAYOUT_SAMPLE_FRACTION = 0.02
_MAX_HOT_ANCHORS = 1_000_000
_SHARD_WORDS_PER_VARIANT = 500


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_words: int = 500_000
) -> DataFrame:
    """Remove repeated passages, returning ``(doc_id, text, n_words, n_removed, spans)`` per row.

    Words are delimited by ASCII whitespace. A word is removed if it lies in ``window`` consecutive
    words that also occur at any other position in the input, in the same document or another; no
    copy is kept. ``text`` joins the remaining words with single spaces, and ``spans`` locates what
    was removed in the original text. Each index covers about ``shard_words`` words.

    Null and empty texts have no words, and a text shorter than a window keeps all its words.
    Duplicate rows are treated like any other copies.
    """
    texts = select_texts(docs)
    shared = _find_shared_passages(texts, window, shard_words)
    with staged(
        _search_shards(shared, texts, window, shard_words), "repeats"
    ) as repeats:
        intervals = skew_aware_join(shared, repeats, "passage").select(
            "doc_id", "start", inline("intervals")
        )
        doc_interval = struct((col("start") + col("skip")).alias("start"), "length")
        removals = intervals.groupBy("doc_id").agg(
            collect_set(doc_interval).alias("stretches")
        )
        removals = materialize(removals, "cuts")
    return map_chunks(
        texts.join(removals.hint("shuffle_hash"), "doc_id", "left"),
        _remove_duplicate_spans,
        f"doc_id long, text string, n_words long, n_removed long, spans {SPANS}",
    )


def _find_shared_passages(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return ``(doc_id, start, length, anchor, passage)`` for passages with a non-unique anchor."""
    hot_anchors = _find_hot_anchors(texts, window, shard_words)
    with staged(_extract_passages(texts, window, hot_anchors), "passages") as passages:
        with_counts = with_key_aggregates(passages, "anchor", uses=count("*"))
        return materialize(
            with_counts.filter("uses > 1").drop("uses"), "shared-passages"
        )


def _find_hot_anchors(texts: DataFrame, window: int, shard_words: int) -> np.ndarray:
    """Return anchors with enough distinct passages to skew a shard, such as those of boilerplate.

    Their windows are hash-partitioned individually instead. This affects only the shard layout,
    never the result, so a sample of the documents is enough to detect them.
    """
    sampled = _extract_passages(
        texts.sample(_LAYOUT_SAMPLE_FRACTION, seed=0), window, np.empty(0, np.uint64)
    )
    variants = sampled.groupBy("anchor").agg(
        count_distinct("passage").alias("variants")
    )
    max_variants = _LAYOUT_SAMPLE_FRACTION * shard_words / _SHARD_WORDS_PER_VARIANT
    hot_anchors = variants.filter(col("variants") > max_variants).orderBy(
        desc("variants")
    )
    return (
        hot_anchors.limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


def _extract_passages(texts: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    return map_chunks(
        texts,
        partial(_extract_chunk_passages, window=window, crowded=crowded),
        "doc_id long, start int, length int, anchor long, passage long",
    )


def _extract_chunk_passages(
    chunk: pa.RecordBatch, window: int, crowded: np.ndarray
) -> Columns:
    words = Words(chunk["text"])
    hash_ranges = words.stretch_hasher()
    ngram_size = min(_ANCHOR_WORDS, window)
    ngram_starts = np.arange(len(words.starts) - ngram_size + 1)
    ngram_hashes = hash_ranges(ngram_starts, ngram_starts + ngram_size)
    windows = concat_ranges(words.first[:-1], np.maximum(words.counts - window + 1, 0))
    anchor_idx = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[windows]
    is_hot = np.isin(ngram_hashes, crowded)[anchor_idx]
    run_starts = find_run_starts(np.where(is_hot, -1 - windows, anchor_idx))
    starts = windows[run_starts]
    lengths = np.diff(run_starts, append=len(windows)) + window - 1
    text_idx = words.text_of(starts)
    passage_hashes = hash_ranges(starts, starts + lengths)
    return {
        "doc_id": chunk["doc_id"].take(text_idx),
        "start": starts - words.first[text_idx],
        "length": lengths,
        "anchor": np.where(
            is_hot[run_starts], passage_hashes, ngram_hashes[anchor_idx[run_starts]]
        ).view(np.int64),
        "passage": passage_hashes.view(np.int64),
    }


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    positions, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return positions


def _search_shards(
    shared: DataFrame, texts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return ``(passage, intervals)`` for each distinct passage that has a repeated window."""
    distinct_passages = shared.groupBy("anchor", "passage", "length").agg(
        F.min("doc_id").alias("doc_id"),
        min_by("start", "doc_id").alias("start"),
        (count("*") > 1).alias("repeated"),
    )
    request = struct("start", "length", "anchor", "passage", "repeated")
    requests = distinct_passages.groupBy("doc_id").agg(
        collect_list(request).alias("stretches"), F.sum("length").alias("n_words")
    )
    requests = materialize(requests, "wanted-passages")
    n_shards = ceil((requests.select(F.sum("n_words")).first()[0] or 1) / shard_words)
    passages = map_chunks(
        with_texts(requests, texts).dropDuplicates(["doc_id"]),
        _extract_passage_words,
        "anchor long, passage long, repeated boolean, words string",
    )
    return map_groups(
        passages.withColumn("shard", pmod("anchor", lit(n_shards)))
        .drop("anchor")
        .groupBy("shard"),
        partial(_search_shard, window=window),
        "passage long, intervals array<struct<skip: int, length: int>>",
    )


def _extract_passage_words(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    starts, ends, requests = _get_valid_intervals(chunk, words)
    passage_texts = words.joined(concat_ranges(starts, ends - starts), ends - starts)
    return {
        name: requests.field(name) for name in ("anchor", "passage", "repeated")
    } | {"words": passage_texts}


def _search_shard(shard: pa.Table, window: int) -> Columns:
    passages = pc.split_pattern(shard["words"].combine_chunks(), " ")
    lengths = passages.value_lengths().to_numpy()
    symbols = passages.flatten().dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, lengths, shard["repeated"].to_numpy())
    match_lengths = index.matching_statistics(symbols, lengths, window)
    starts = np.flatnonzero(match_lengths)
    starts = starts[find_run_starts(starts + match_lengths[starts])]
    passage_idx = list_parent_indices(lengths)[starts]
    matched_idx, inverse = np.unique(passage_idx, return_inverse=True)
    intervals = to_structs(
        skip=starts - list_offsets(lengths)[passage_idx], length=match_lengths[starts]
    )
    return {
        "passage": shard["passage"].take(matched_idx),
        "intervals": to_lists(inverse, len(matched_idx), intervals),
    }


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"])
    starts, ends = words.merged(*_get_valid_intervals(chunk, words)[:2])
    retained_idx = np.delete(
        np.arange(len(words.starts)), concat_ranges(starts, ends - starts)
    )
    n_retained = np.diff(np.searchsorted(retained_idx, words.first))
    spans = to_structs(**words.located(starts, ends))
    return {
        "doc_id": chunk["doc_id"],
        "text": words.joined(retained_idx, n_retained),
        "n_words": words.counts,
        "n_removed": words.counts - n_retained,
        "spans": to_lists(words.text_of(starts), chunk.num_rows, spans),
    }


def _get_valid_intervals(
    chunk: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the starts, ends and entries of the ``stretches`` within their text's bounds."""
    text_idx, entries = from_lists(chunk["stretches"])
    starts = words.first[text_idx] + entries.field("start").to_numpy()
    ends = starts + entries.field("length").to_numpy()
    in_bounds = ends <= words.first[text_idx + 1]
    return starts[in_bounds], ends[in_bounds], entries.filter(in_bounds)
