"""Deduplicate sightings into postings with their first-seen content and recurrence statistics.

This uses a single aggregation rather than a window joined to a count. Map-side partial aggregation
handles skew: a sponsored posting with a third of all sightings shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from skilltide.operators.normalize import (
    CONTENT_COLUMNS,
    INGESTION_DATE,
    INGESTED_AT,
    POSTING_KEY,
)

FIRST_SEEN_DATE = "first_seen_ingestion_date"
LAST_SEEN_DATE = "last_seen_ingestion_date"
RECURRENCE_COLUMNS = (FIRST_SEEN_DATE, LAST_SEEN_DATE, "times_seen")


def sighting_sort_key(content: tuple[str, ...] = CONTENT_COLUMNS) -> Column:
    """Build a struct that sorts sightings by ingestion date and time, with content as tie-breaker."""
    return struct(INGESTION_DATE, INGESTED_AT, *content)


def get_sighting_time(sighting_col: str) -> Column:
    """Extract the ingestion date and time from a :func:`sighting_sort_key` column."""
    return struct(f"{sighting_col}.{INGESTION_DATE}", f"{sighting_col}.{INGESTED_AT}")


def get_sighting_content(sighting_col: str) -> Column:
    """Extract the content fields from a :func:`sighting_sort_key` column."""
    return col(sighting_col).dropFields(INGESTION_DATE, INGESTED_AT)


def content_digest(content: Column) -> Column:
    """Return the SHA-256 of a content struct, used in place of the content to keep rows narrow."""
    return unhex(sha2(to_json(content, {"timeZone": "UTC"}), 256))


def aggregate_sightings(
    sightings: DataFrame,
    content: tuple[str, ...] = CONTENT_COLUMNS,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each posting's ``earliest`` sighting and the set of ``days`` on which it was seen.

    Both aggregates can be merged without the source rows, which incremental and streaming jobs
    rely on. The set has at most one entry per calendar day. Sightings with a null key are dropped.
    """
    aggregates = {
        "earliest": F.min(sighting_sort_key(content)),
        "days": collect_set(INGESTION_DATE),
        **extra_aggs,
    }
    # Sort-based aggregation is faster with the high-cardinality column first.
    postings = drop_null_keys(sightings).groupBy("job_id", "source")
    return postings.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def posting_columns(content: tuple[str, ...] = CONTENT_COLUMNS) -> list[Column]:
    """Return the content and recurrence columns to select from :func:`aggregate_sightings` output."""
    return [
        *(col(f"earliest.{name}").alias(name) for name in content),
        array_min("days").alias(FIRST_SEEN_DATE),
        array_max("days").alias(LAST_SEEN_DATE),
        size("days").cast("bigint").alias("times_seen"),
    ]


def deduplicate(
    sightings: DataFrame, last_col: str = CONTENT_COLUMNS[-1], **extra_aggs: Column
) -> DataFrame:
    """Return one row per posting, with the content columns up to and including ``last_col``.

    Later columns only break ties between equal earlier ones, so pruning them changes no values
    and lets a report on titles or employers skip reading descriptions. ``extra_aggs`` adds named
    aggregates over a posting's sightings without another shuffle.
    """
    content = content_columns_through(last_col)
    return aggregate_sightings(sightings, content, **extra_aggs).select(
        *POSTING_KEY, *posting_columns(content), *extra_aggs
    )


def content_columns_through(last_col: str) -> tuple[str, ...]:
    """Return the content columns up to and including ``last_col``."""
    return CONTENT_COLUMNS[: CONTENT_COLUMNS.index(last_col) + 1]


def days_seen(sightings: DataFrame) -> DataFrame:
    """Return the set of ``days`` on which each posting was seen."""
    return (
        drop_null_keys(sightings)
        .groupBy(*POSTING_KEY)
        .agg(collect_set(INGESTION_DATE).alias("days"))
    )


def drop_null_keys(sightings: DataFrame) -> DataFrame:
    """Drop sightings with a null ``job_id``. Any string is a valid key, even an empty one."""
    return sightings.filter("job_id IS NOT NULL")
