"""Predefined queries for the corpus operators. Each takes a session and a folder of tables.

The folder contains ``documents`` (doc_id, text, lang) and, where needed, ``labels`` (doc_id, toxic)
and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``. Results contain digests
instead of full texts, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from skilltide.llm.corpus import select_texts
from skilltide.llm.decontamination import find_contamination
from skilltide.llm.exact_dedup import collapse_white_space, exact_duplicates
from skilltide.llm.jaccard_join import JaccardJoin
from skilltide.llm.language_id import LanguageFilters
from skilltide.llm.line_dedup import drop_common_lines
from skilltide.llm.packing import pack_by_length, token_counts
from skilltide.llm.pii import PiiTagger
from skilltide.llm.pii_patterns import KINDS
from skilltide.llm.substring_dedup import remove_repeated_passages
from skilltide.llm.token_store import TokenStore
from skilltide.llm.toxicity import ToxicityModel
from skilltide.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning them if there are fewer partitions than cores."""
    docs = read_table(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if docs.rdd.getNumPartitions() < cores
        else docs
    )


def load_default_tokenizer() -> str:
    """Return the URI of the word-level tokenizer in the local ``TOKENIZER_DIR`` folder."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], 'word_bpe_49k.json').absolute().as_posix()}"


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's PII pattern matches by kind, and list its pattern and learned spans."""
    docs = read_documents(spark, folder)
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    tagged_docs = PiiTagger.fit_on_patterns(docs).find(docs)
    return tagged_docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        _sha256(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequences to 65,536-token batches, using 16 length buckets of up to 4,096 tokens."""
    return pack_by_length(
        token_counts(read_documents(spark, folder), load_default_tokenizer())
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.9 over three-word shingles."""
    return JaccardJoin(
        read_documents(spark, folder), width=3, threshold=0.9
    ).components()


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token ids, and decode each document's offset and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, folder, "documents"), load_default_tokenizer(), end_id=2
    )
    return store.documents(with_ids=False)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of them; the rest are ``held_out``."""
    docs = read_documents(spark, folder)
    held_out = _assign_fold(4) == 2
    predictions = LanguageFilters.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of those not ``held_out``."""
    docs = read_documents(spark, folder)
    held_out = _assign_fold(5) == 0
    model = ToxicityModel.from_labels(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines of 40 or more characters that occur in at least five documents."""
    cleaned = drop_common_lines(
        read_documents(spark, folder), min_length=40, min_documents=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by whitespace-normalized text, and identify the one to keep per group."""
    docs = read_documents(spark, folder)
    digest = _sha256(collapse_white_space(col("text"))).alias("text_sha256")
    return exact_duplicates(docs).join(
        select_texts(docs).select("doc_id", digest).distinct(), "doc_id"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once in the corpus."""
    cleaned = remove_repeated_passages(read_documents(spark, folder), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(
        read_documents(spark, folder), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)
