"""Shared helpers to select and filter documents and pass their text to NumPy through Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skilltide.operators.joins import build_key_filter
from skilltide.sources.scratch import materialize

# Small enough for the arrays derived from one chunk of text to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64
_MAX_BROADCAST_IDS = 1_000_000

Columns = Mapping[str, Any]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, dropping null ids and replacing null text with an empty string."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return _drop_null_ids(docs).select(doc_id, _text_or_empty().alias("text"))


def with_texts(subset_df: DataFrame, docs: DataFrame, how: str = "inner") -> DataFrame:
    """Join document text to a materialized DataFrame that references a small subset of ``docs``."""
    texts = build_key_filter(subset_df, ["doc_id"], _MAX_BROADCAST_IDS)(
        select_texts(docs)
    )
    return texts.join(subset_df.hint("shuffle_hash"), "doc_id", how)


def sample_doc_ids(count: int, docs: DataFrame) -> DataFrame:
    """Sample up to ``count`` distinct ids by hash and mark the result for broadcast."""
    ids = docs.select("doc_id").dropna().distinct()
    return broadcast(ids.orderBy(xxhash64("doc_id"), "doc_id").limit(count))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a narrow, materialized DataFrame for a broadcast join if small, else shuffle hash."""
    return df.hint("broadcast" if df.count() <= _MAX_BROADCAST_IDS else "shuffle_hash")


def filter_by_text(
    docs: DataFrame,
    predicate: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
) -> DataFrame:
    """Filter documents by their text without a shuffle, preserving all columns.

    ``predicate`` takes batches with a ``text`` column and yields one boolean per row, in order.
    """

    @arrow_udf("boolean")
    def evaluate_predicate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            pa.array, predicate(pa.record_batch({"text": text}) for text in texts)
        )
        pa.default_memory_pool().release_unused()

    # Spark would push a deterministic filter below a repartition meant to parallelize it.
    return _drop_null_ids(docs).where(
        evaluate_predicate.asNondeterministic()(_text_or_empty())
    )


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row per kept document, given ``(doc_id, kept)`` for every input row.

    Duplicate ids are detected in the narrow ``decisions`` table, so only their texts need sorting.
    """
    doc_decisions = decisions.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("n")
    )
    rejected_or_duplicated = materialize(
        doc_decisions.where("NOT kept OR n > 1"), "exceptions"
    )
    unique_docs = exclude_documents(docs, rejected_or_duplicated)
    duplicate_ids = rejected_or_duplicated.where("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_ids(docs, duplicate_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti join documents to a materialized DataFrame on ``doc_id``, preserving all columns."""
    return _filter_by_ids(docs, excluded_ids, "left_anti")


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk of rows to the columns of ``schema``. Requires a ``text`` column."""
    return map_partitions(rows, lambda batches: map(func, iter_chunks(batches)), schema)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings, cast to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        # Release this task's buffers, since the Python worker is reused for other tasks.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow``, casting the output to ``schema``. The caller must bound group sizes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return groups.applyInArrow(
        lambda table: pa.Table.from_pydict(func(table), schema=arrow_schema), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most ``max_bytes`` of text plus one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // max_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
        ):
            yield batch.slice(start, end - start)


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.where(col("doc_id").isNotNull())


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi join or anti join documents to a materialized DataFrame of ids."""
    ids = with_join_hint(ids_df.select("doc_id")).alias("ids")
    join_condition = col("docs.doc_id") == col("ids.doc_id")
    return _drop_null_ids(docs).alias("docs").join(ids, join_condition, how)
