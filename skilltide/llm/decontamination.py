"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The corpus and benchmark are normalized the same way: A-Z is lowercased, and each word (a run of
ASCII letters, digits and non-ASCII characters) is followed by one space. Each benchmark n-gram
becomes a space-delimited pattern. One scan finds all matches without shuffling the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from skilltide.llm.arrays import to_lists, to_structs
from skilltide.llm.corpus import (
    Columns,
    iter_chunks,
    filter_by_text,
    map_partitions,
    select_texts,
    exclude_documents,
)
from skilltide.llm.words import SPANS, Words
from skilltide.sources.scratch import materialize

_MAX_PATTERN_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    max_pattern_bytes: int = _MAX_PATTERN_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, spans, item_ids, n_hit)`` for every row of ``docs``.

    ``benchmark`` has an ``item_id`` and the ``text_columns``, such as a question and an answer.
    A pattern is ``window`` consecutive words of one such text, or the whole text if shorter.
    ``spans`` holds the matched ranges as word and code point offsets into the original text.
    ``n_hit`` counts the matched words, and ``item_ids`` lists the matched items as sorted strings.

    Texts that are null or have no words never match, on either side. An item with a null id
    contributes spans but is omitted from ``item_ids``, and duplicate items are listed once.
    Duplicate documents get identical results.

    The automaton uses about 50 bytes of memory per pattern byte. A benchmark that exceeds
    ``max_pattern_bytes`` is partitioned across several automata, each requiring its own scan.
    """
    partitions = _partition_benchmark(
        benchmark, text_columns, window, max_pattern_bytes
    )
    scans = (
        _scan_for_matches(select_texts(docs), items, window) for items in partitions
    )
    results = next(scans)
    if len(partitions) > 1:
        results = _merge_scan_results(
            results, [materialize(s.filter("size(spans) > 0"), "hits") for s in scans]
        )
    matched_word_count = expr(
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.start_word)"
    )
    return results.withColumn("n_hit", matched_word_count)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    max_pattern_bytes: int = _MAX_PATTERN_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` would flag, preserving all columns.

    If the benchmark fits in one automaton, this takes a single scan and no shuffle.
    """
    first_partition, *other_partitions = _partition_benchmark(
        benchmark, text_columns, window, max_pattern_bytes
    )
    if other_partitions:
        scans = (
            _scan_for_matches(select_texts(docs), items, window).filter(
                "size(spans) > 0"
            )
            for items in other_partitions
        )
        hits = [materialize(scan.select("doc_id"), "hits") for scan in scans]
        docs = exclude_documents(docs, reduce(DataFrame.union, hits))
    return filter_by_text(
        docs, _make_matcher_task(first_partition, window, _Matcher.is_clean)
    )


def _partition_benchmark(
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window: int,
    max_pattern_bytes: int,
) -> list[DataFrame]:
    """Hash-partition the benchmark into one ``(item_id, text)`` DataFrame per automaton."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        explode(array(*(col(name).cast("string") for name in text_columns))).alias(
            "text"
        ),
    ).filter("text IS NOT NULL")
    estimated_bytes = window * (
        items.select(F.sum(octet_length("text"))).first()[0] or 1
    )
    num_partitions = ceil(estimated_bytes / max_pattern_bytes)
    partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
    return [items.filter(partition_id == i) for i in range(num_partitions)]


class _Matcher:
    """An Aho-Corasick matcher over the word n-grams of benchmark items."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window: int):
        words = _tokenize_normalized(pa.array(texts, pa.string()))
        search_text, offsets = _build_search_text(words)
        patterns = defaultdict(set)
        for item_id, first_word, word_count in zip(item_ids, words.first, words.counts):
            length = min(word_count, window)
            for start in (
                range(first_word, first_word + word_count - length + 1)
                if word_count
                else ()
            ):
                patterns[search_text[offsets[start] : offsets[start + length] + 1]].add(
                    item_id
                )
        self._items = [ids - {None} for ids in patterns.values()]
        self._lengths = np.array(
            [pattern.count(" ") - 1 for pattern in patterns], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(patterns):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def is_clean(self, chunk: pa.RecordBatch) -> np.ndarray:
        text_indices, *_ = self._occurrences(_tokenize_normalized(chunk["text"]))
        return np.bincount(text_indices, minlength=chunk.num_rows) == 0

    def scan(self, chunk: pa.RecordBatch) -> Columns:
        words = _tokenize_normalized(chunk["text"])
        text_indices, pattern_ids, starts, ends = self._occurrences(words)
        item_ids = [set() for _ in range(chunk.num_rows)]
        for row, pattern_id in set(zip(text_indices.tolist(), pattern_ids.tolist())):
            item_ids[row] |= self._items[pattern_id]
        starts, ends = words.merged(starts, ends)
        spans = to_structs(**words.located(starts, ends))
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "spans": to_lists(words.text_of(starts), chunk.num_rows, spans),
            "item_ids": [sorted(ids) for ids in item_ids],
        }

    def _occurrences(self, words: Words) -> list[np.ndarray]:
        """Return the text index, pattern id, start and end word of each match within one text."""
        search_text, offsets = _build_search_text(words)
        matches = list(self._automaton.iter(search_text)) if self._items else []
        end_offsets, pattern_ids = np.array(matches, np.int64).reshape(-1, 2).T
        ends = np.searchsorted(offsets, end_offsets)
        starts = ends - self._lengths[pattern_ids]
        text_indices = words.text_of(starts)
        within_text = text_indices == words.text_of(ends - 1)
        return [
            values[within_text] for values in (text_indices, pattern_ids, starts, ends)
        ]


def _tokenize_normalized(texts: pa.Array) -> Words:
    def is_word_byte(data: np.ndarray) -> np.ndarray:
        is_digit = (data >= ord("0")) & (data <= ord("9"))
        return is_digit | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)

    return Words(pc.ascii_lower(texts), is_word_byte)


def _build_search_text(words: Words) -> tuple[str, np.ndarray]:
    """Return the space-delimited words, one character per byte, and the offset of each space."""
    data, offsets = words.spaced()
    return " " + data.tobytes().decode("latin-1"), offsets


def _scan_for_matches(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    schema = f"doc_id long, n_words long, spans {SPANS}, item_ids array<string>"
    return map_partitions(
        texts, _make_matcher_task(items, window, _Matcher.scan), schema
    )


def _make_matcher_task(items: DataFrame, window: int, method: Callable) -> Callable:
    """Return a task function that builds the matcher once and calls ``method`` on each chunk."""
    item_columns = items.toArrow().to_pydict()

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator:
        matcher = None
        for chunk in iter_chunks(batches):
            matcher = matcher or _Matcher(
                item_columns["item_id"], item_columns["text"], window
            )
            yield method(matcher, chunk)

    return match_batches


def _merge_scan_results(
    first_scan: DataFrame, other_hits: list[DataFrame]
) -> DataFrame:
    """Merge the hits from the remaining scans into the result of the first."""
    hits_by_doc = reduce(DataFrame.unionByName, other_hits).distinct().groupBy("doc_id")
    hits_by_doc = hits_by_doc.agg(
        flatten(collect_list("spans")).alias("more_spans"),
        flatten(collect_list("item_ids")).alias("more_item_ids"),
    )

    def merge_arrays(name: str) -> Column:
        return sort_array(coalesce(array_union(name, f"more_{name}"), name))

    return first_scan.join(hits_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        aggregate(merge_arrays("spans"), array().cast(SPANS), _append_span).alias(
            "spans"
        ),
        merge_arrays("item_ids").alias("item_ids"),
    )


def _append_span(spans: Column, span: Column) -> Column:
    """Append a span to sorted spans, merging it with the last if they overlap or are adjacent."""
    last_span = try_element_at(spans, lit(-1))
    merged_span = last_span
    for field in ("end_word", "end"):
        merged_span = merged_span.withField(
            field, greatest(last_span[field], span[field])
        )
    return when(
        span["start_word"] <= last_span["end_word"],
        array_append(F.slice(spans, 1, size(spans) - 1), merged_span),
    ).otherwise(array_append(spans, span))
