"""Pipeline that cleans raw documents and plans training batches.

Each stage takes the session, the previous stage's output, and the input table directory. Every
stage but the last is a filter that returns input rows unchanged, including extra columns. Rows with
a null ``doc_id`` are dropped, and null text is treated as empty; see :mod:`skilltide.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.llm.decontamination import drop_contaminated
from skilltide.llm.exact_dedup import drop_exact_duplicates
from skilltide.llm.jaccard_join import drop_near_duplicates
from skilltide.llm.packing import pack_by_length, token_counts
from skilltide.llm.queries import load_default_tokenizer, read_documents, read_table
from skilltide.llm.toxicity import ToxicityModel
from skilltide.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``; no toxic labels, no drops."""
    return ToxicityModel.from_labels(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-word n-gram from ``benchmark``, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches, returning one row per sequence."""
    return pack_by_length(token_counts(docs, load_default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", plan_batches),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
