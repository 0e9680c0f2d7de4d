"""Enrich landed records with skills and labels as they arrive, ahead of the daily rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skilltide.feeds import Feed
from skilltide.operators.dedup import drop_null_keys
from skilltide.operators.enrich import enrich
from skilltide.operators.normalize import (
    INGESTION_DATE,
    union_across_feeds,
    normalize_lines,
)
from skilltide.rules import TAXONOMIES, Rulebook

_ORIGIN_COLUMNS = (INGESTION_DATE, "file_name", "line_no")


def enrich_landed_lines(
    lines_df: DataFrame, base_dir: str, rules: Rulebook
) -> DataFrame:
    """Append skills and labels for each new valid line in the stream, and return the output table.

    Lines are processed independently, so the query needs no state or shuffle, and Spark's file
    sink writes each result exactly once.
    """

    def normalize_feed(feed: Feed) -> DataFrame:
        return normalize_lines(
            lines_df.filter(col("source") == feed.name), feed, _ORIGIN_COLUMNS
        )

    enriched_df = enrich(
        drop_null_keys(union_across_feeds(normalize_feed)),
        rules.skills,
        rules.taxonomies,
    )
    output_df = enriched_df.select(
        "source", *_ORIGIN_COLUMNS, "job_id", "skills", *TAXONOMIES
    )
    output_path = f"{base_dir}/records"
    writer = output_df.writeStream.option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer.format("parquet").trigger(availableNow=True).start(
        output_path
    ).awaitTermination()
    return lines_df.sparkSession.read.schema(output_df.schema).parquet(output_path)
