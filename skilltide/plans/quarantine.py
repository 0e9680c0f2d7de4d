"""Validate landed lines and quarantine those that cannot be parsed into postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnull, when

from skilltide.feeds import FEEDS
from skilltide.functions.columns import built_once, let
from skilltide.functions.json_text import extract_json_fields
from skilltide.functions.text import is_blank
from skilltide.operators.normalize import INGESTION_DATE

LINE_KEY = ("source", INGESTION_DATE, "file_name", "line_no")


def quarantine_lines(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``verdict=accepted`` and ``verdict=quarantined`` under ``<output_path>/lines``.

    Each line is written unchanged to exactly one of them, partitioned by feed and ingestion date,
    in a single pass without a shuffle. Returns the quarantined lines with their ``reason``.
    """
    is_known_feed = col("source").isin([feed.name for feed in FEEDS])
    classified_df = lines_df.select(
        *LINE_KEY, rejection_reason().alias("reason"), "line"
    ).withColumns(
        {
            "verdict": when(isnull("reason"), "accepted").otherwise("quarantined"),
            # An unknown feed's name is arbitrary input and unsafe to use in a partition path.
            "feed": when(is_known_feed, col("source")).otherwise("unknown"),
        }
    )
    writer = classified_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("verdict", "feed", INGESTION_DATE).parquet(
        f"{output_path}/lines"
    )
    stored_df = lines_df.sparkSession.read.schema(classified_df.schema).parquet(
        f"{output_path}/lines"
    )
    return stored_df.filter("verdict = 'quarantined'").select(
        *LINE_KEY, "reason", "line"
    )


@built_once
def rejection_reason() -> Column:
    """Return the reason a ``(source, line)`` row fails validation, or null if it is valid."""
    source, line = col("source"), col("line")

    def validate_key(key: Column) -> Column:
        return when(key.isNull(), "malformed").when(get(key, 0).isNull(), "no_key")

    keys = (
        when(source == feed.name, extract_json_fields(line, [feed.key]))
        for feed in FEEDS
    )
    return (
        when(~source.isin([feed.name for feed in FEEDS]), "unknown_feed")
        .when(is_blank(line), "blank")
        .otherwise(let(coalesce(*keys), validate_key))
    )
