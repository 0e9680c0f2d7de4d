"""Content history of each posting, with every distinct version stored once.

Most sightings repeat an earlier version of their posting. Jobs that process a posting's history
therefore work on digests and join the text back only for the remaining rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    count,
    inline,
    min_by,
    struct,
)

from skilltide.operators.dedup import content_digest, drop_null_keys
from skilltide.operators.joins import build_key_filter
from skilltide.operators.normalize import (
    CONTENT_COLUMNS,
    INGESTION_DATE,
    INGESTED_AT,
    POSTING_KEY,
)
from skilltide.sources.scratch import materialize

_CONTENT_KEY = [*POSTING_KEY, "digest"]


class ContentHistory:
    """The distinct content versions of each posting, with the times each version was ingested."""

    def __init__(self, sightings: DataFrame):
        df = drop_null_keys(sightings).withColumn("content", struct(*CONTENT_COLUMNS))
        versions = df.groupBy(
            content_digest(col("content")).alias("digest"), *POSTING_KEY
        ).agg(
            any_value("content").alias("content"),
            collect_set(struct(INGESTION_DATE, INGESTED_AT)).alias("times"),
        )
        self._contents = materialize(versions, "contents")

    def earliest_per(self, period_name: str, period: Column) -> DataFrame:
        """Return the date and ``digest`` of the earliest sighting per posting and period.

        ``period`` is an expression over ingestion date and time. Content is compared only to
        break ties when several versions share a period's earliest timestamp.
        """
        sightings = self._contents.select(*_CONTENT_KEY, inline("times"))
        per_timestamp = sightings.groupBy(
            *POSTING_KEY, INGESTION_DATE, INGESTED_AT
        ).agg(F.min("digest").alias("digest"), (count("*") > 1).alias("tied"))
        first_sighting = F.min(
            struct(INGESTION_DATE, INGESTED_AT, "digest", "tied")
        ).alias("first")
        per_period = per_timestamp.groupBy(*POSTING_KEY, period.alias(period_name)).agg(
            first_sighting
        )
        earliest = materialize(
            per_period.select(*POSTING_KEY, period_name, "first.*"), "earliest"
        )
        ties = (
            earliest.filter("tied")
            .drop("digest")
            .join(sightings, [*POSTING_KEY, INGESTION_DATE, INGESTED_AT])
        )
        contents = build_key_filter(earliest.filter("tied"), POSTING_KEY)(
            self._contents
        )
        grouped_ties = ties.join(contents, _CONTENT_KEY).groupBy(
            *POSTING_KEY, period_name, INGESTION_DATE
        )
        resolved_ties = grouped_ties.agg(min_by("digest", "content").alias("digest"))
        return (
            earliest.filter("NOT tied")
            .select(*resolved_ties.columns)
            .union(resolved_ties)
        )

    def with_content(self, df: DataFrame) -> DataFrame:
        """Replace the ``digest`` column with the corresponding content columns."""
        passthrough_cols = df.drop("digest").columns
        return df.join(self._contents, _CONTENT_KEY).select(
            *passthrough_cols, "content.*"
        )
