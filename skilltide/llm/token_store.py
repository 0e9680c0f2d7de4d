"""Storage for a corpus as a single stream of token ids, in Re-Pair compressed shards.

A store is a folder with two Parquet tables. A row of ``shards`` holds the token ids of consecutive
documents as a grammar (see :mod:`skilltide.llm.grammar`), with the documents' ids and lengths.
The shards written by one task form a *part*; ``parts`` records each part's offset in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from skilltide.llm.arrays import list_offsets
from skilltide.llm.corpus import (
    Columns,
    iter_chunks,
    with_join_hint,
    map_partitions,
    select_texts,
)
from skilltide.llm.grammar import Grammar, pack_bits, unpack_bits
from skilltide.llm.tokens import Encoder, read_tokenizer
from skilltide.session import session_defaults

_SHARD_SCHEMA = (
    "part long, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_lengths array<long>, "
    "first_rule long, rules binary, expansion_lengths binary, sequence binary"
)
# Rows are large, so keep row groups small to let readers skip to the shards they need.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
_FULL_ID_RANGE = (-(1 << 63), (1 << 63) - 1)


class TokenStore:
    """Reader and writer for a token store in a folder accessible to Spark."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 20,
        part_bytes: int = 64 << 20,
    ) -> None:
        """Encode the documents in ascending ``doc_id`` order, each followed by ``end_id``.

        The store must not exist yet. Each task encodes about ``part_bytes`` of text, and closes a
        shard after the document that brings it to ``shard_tokens``. A null or empty text is stored
        as just ``end_id``. Duplicate rows are all stored.
        """
        texts = select_texts(docs)
        total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
        n_parts = max(
            ceil(total_bytes / part_bytes), self._spark.sparkContext.defaultParallelism
        )
        encode = partial(
            _encode_partition,
            tokenizer=read_tokenizer(self._spark, tokenizer_path),
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        ordered = texts.repartitionByRange(n_parts, "doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        shards = map_partitions(ordered, encode, _SHARD_SCHEMA)
        with session_defaults(self._spark, _SMALL_ARROW_BATCH_CONF):
            shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                f"{self._folder}/shards"
            )

        sizes = (
            self._stored_shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        start = F.sum("size").over(Window.orderBy("part")) - col("size")
        sizes.select("part", start.alias("part_start")).write.parquet(
            f"{self._folder}/parts"
        )

    def documents(
        self, between: tuple[int, int] = _FULL_ID_RANGE, with_ids: bool = True
    ) -> DataFrame:
        """Decode an inclusive ``doc_id`` range into ``(doc_id, start, n_tokens, ids_crc32)``.

        ``start`` is the offset in the stream, and the checksum is over the decoded token ids as
        little-endian 32-bit integers. The ``ids`` column is appended unless ``with_ids`` is false.
        """
        shards = self._shards().filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        decode = partial(_decode_documents, between=between)
        return map_partitions(
            shards, decode, f"{schema}, ids array<int>" if with_ids else schema
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Decode a half-open range of the stream into ``(start, ids)`` per overlapping shard."""
        shards = self._shards().filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        decode = partial(_decode_range, start=start, stop=stop)
        return map_partitions(shards, decode, "start long, ids array<int>")

    def _stored_shards(self) -> DataFrame:
        return self._spark.read.schema(_SHARD_SCHEMA).parquet(f"{self._folder}/shards")

    def _shards(self) -> DataFrame:
        """Return the shards with their ``start`` offsets. ``parts`` is 16 bytes per write task."""
        parts = self._spark.read.parquet(f"{self._folder}/parts")
        shards = self._stored_shards().join(with_join_hint(parts), "part")
        return shards.withColumn("start", col("part_start") + col("start_in_part"))


def _encode_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, shard_tokens: int
) -> Iterator[Columns]:
    part_id, offset = None, 0
    for doc_ids, lengths, ids in _split_into_shards(
        batches, Encoder(tokenizer), end_id, shard_tokens
    ):
        part_id = doc_ids[0] if part_id is None else part_id
        grammar = Grammar.of(ids)
        shard = {
            "part": part_id,
            "start_in_part": offset,
            "n_tokens": len(ids),
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "doc_ids": doc_ids,
            "doc_lengths": lengths,
            "first_rule": grammar.first_rule,
            "rules": pack_bits(grammar.rules),
            "expansion_lengths": pack_bits(grammar.expansion_lengths),
            "sequence": pack_bits(grammar.sequence),
        }
        yield {name: [value] for name, value in shard.items()}
        offset += len(ids)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    doc_ids, documents, n_tokens, end_token = [], [], 0, np.array([end_id], np.uint32)

    def build_shard() -> tuple[list[int], list[int], np.ndarray]:
        ids = np.concatenate(
            [tokens for document in documents for tokens in (document, end_token)]
        )
        return doc_ids, [len(document) + 1 for document in documents], ids

    for chunk, ids, counts in encoder.encode(iter_chunks(batches)):
        for doc_id, document in zip(
            chunk["doc_id"].to_pylist(), np.split(ids, np.cumsum(counts))
        ):
            doc_ids.append(doc_id)
            documents.append(document)
            n_tokens += len(document) + 1
            if n_tokens >= shard_tokens:
                yield build_shard()
                doc_ids, documents, n_tokens = [], [], 0
    if n_tokens:
        yield build_shard()


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Columns, Grammar]]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            rules, lengths, sequence = (
                unpack_bits(shard[name])
                for name in ("rules", "expansion_lengths", "sequence")
            )
            yield shard, Grammar(
                shard["first_rule"], rules.reshape(-1, 2), lengths, sequence
            )


def _decode_documents(
    batches: Iterator[pa.RecordBatch], between: tuple[int, int]
) -> Iterator[Columns]:
    for shard, grammar in _deserialize_shards(batches):
        doc_ids = np.array(shard["doc_ids"], np.int64)
        first = doc_ids.searchsorted(between[0])
        last = doc_ids.searchsorted(between[1], "right")
        bounds = list_offsets(shard["doc_lengths"])[first : last + 1]
        ids, offsets = (
            grammar.extract(bounds[0], bounds[-1]).astype("<i4"),
            bounds - bounds[0],
        )
        yield {
            "doc_id": doc_ids[first:last],
            "start": shard["start"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [crc32(document) for document in np.split(ids, offsets)[1:-1]],
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
        }


def _decode_range(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[Columns]:
    for shard, grammar in _deserialize_shards(batches):
        low = max(start - shard["start"], 0)
        high = min(stop - shard["start"], shard["n_tokens"])
        yield {
            "start": [shard["start"] + low],
            "ids": [grammar.extract(low, high).view(np.int32)],
        }
