"""Batching with a fixed token budget, using length buckets that minimize padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from skilltide.llm.arrays import list_offsets
from skilltide.llm.corpus import Columns, iter_chunks, map_partitions, select_texts
from skilltide.llm.tokens import Encoder, read_tokenizer
from skilltide.sources.scratch import materialize


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` for each row.

    The count includes one end token, so a null or empty text has a count of 1.
    """
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, _, counts in Encoder(tokenizer).encode(iter_chunks(batches)):
            yield {"doc_id": chunk["doc_id"], "n_tokens": counts + 1}

    return map_partitions(
        select_texts(docs), count_tokens, "doc_id long, n_tokens long"
    )


def pack_by_length(
    counts: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Assign ``(doc_id, n_tokens)`` rows to batches and return one row per sequence.

    Documents longer than ``max_length`` are split into multiple sequences, never truncated. Each
    sequence is indexed by ``piece`` and covers ``n_tokens`` tokens starting at ``token_start``. It
    is assigned to the ``bucket`` with the smallest ``bucket_length`` that fits, with ``padding`` up
    to that length. ``slot`` is its row index in batch ``batch_id``. A batch holds as many sequences
    from one bucket as ``batch_tokens`` allows, and only a bucket's last batch may be partial.

    Sequences within a bucket are ordered by a hash of their ids, which shuffles them and breaks
    ties independently of partitioning. Rows with a null id or no tokens are skipped. Duplicate rows
    are all packed.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "a batch must hold a sequence of max_length, in at least one bucket"
        )
    sequences = materialize(_split_into_sequences(counts, max_length), "sequences")
    histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    lengths, frequencies = (
        histogram[name].to_numpy() for name in ("n_tokens", "count")
    )
    boundaries = find_optimal_boundaries(lengths, frequencies, buckets) or [max_length]
    sizes = np.diff(
        list_offsets(frequencies)[np.searchsorted(lengths, [0, *boundaries], "right")]
    )
    batch_offsets = list_offsets(-(-sizes // (batch_tokens // np.array(boundaries))))

    bucket = sum((col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    ranked = _with_rank(
        sequences.withColumn("bucket", bucket), int(sizes.max()) // rows_per_task
    )
    length = get(lit(boundaries), "bucket").cast("long")
    rank = col("rank")
    batch_size = floor(batch_tokens / length)
    batch_id = get(lit(batch_offsets.tolist()), "bucket") + floor(rank / batch_size)
    return ranked.select(
        *sequences.columns,
        "bucket",
        length.alias("bucket_length"),
        (length - col("n_tokens")).alias("padding"),
        batch_id.alias("batch_id"),
        (rank % batch_size).alias("slot"),
    )


def find_optimal_boundaries(
    lengths: np.ndarray, frequencies: np.ndarray, buckets: int
) -> list[int]:
    """Return up to ``buckets`` bucket lengths that minimize padding for a sorted histogram.

    Uses dynamic programming: ``cost[k, j]`` is the minimum number of tokens, including padding,
    needed to fit the ``j`` shortest lengths into ``k`` buckets. Ties favour shorter lower buckets.
    """
    num_lengths = len(lengths)
    buckets = min(buckets, len(lengths))
    prefix_sums = list_offsets(frequencies)
    cost = np.full((buckets + 1, num_lengths + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    split = np.zeros_like(cost)
    for end in range(1, num_lengths + 1):
        candidates = (
            cost[:-1, :end] + (prefix_sums[end] - prefix_sums[:end]) * lengths[end - 1]
        )
        split[1:, end], cost[1:, end] = candidates.argmin(axis=1), candidates.min(
            axis=1
        )
    boundaries, end = [], num_lengths
    for k in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = split[k, end]
    return boundaries[::-1]


def _split_into_sequences(counts: DataFrame, max_length: int) -> DataFrame:
    total = col("n_tokens").cast("long")
    start = col("token_start")
    starts = posexplode(sequence(lit(0), total - 1, lit(max_length)))
    return (
        counts.filter(col("doc_id").isNotNull() & (total > 0))
        .select("doc_id", starts.alias("piece", "token_start"), "n_tokens")
        .withColumn("n_tokens", least(total - start, lit(max_length)))
    )


def _with_rank(sequences: DataFrame, min_ranges: int) -> DataFrame:
    """Add a zero-based ``rank`` within each bucket.

    Buckets are partitioned into hash ranges (the ``lane`` column), so the bucket-wide window only
    processes per-range counts.
    """
    sort_key = shiftrightunsigned(xxhash64("doc_id", "piece"), 1)
    with_range = sequences.withColumn(
        "lane", shiftright(sort_key, 63 - max(min_ranges.bit_length(), 6))
    )
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col(
        "count"
    )
    range_offsets = (
        with_range.groupBy("bucket", "lane").count().withColumn("earlier", offset)
    )
    window = Window.partitionBy("bucket", "lane").orderBy(
        sort_key, "doc_id", "piece", "n_tokens"
    )
    rank = col("earlier") + row_number().over(window) - 1
    return with_range.join(range_offsets, ["bucket", "lane"]).withColumn("rank", rank)
