"""Explode saved responses, ``(pull_id, source, pulled_at, page, body)``, into posting records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    ceil,
    col,
    count_if,
    json_object_keys,
    posexplode,
    size,
    transform,
    when,
)

from skilltide.feeds import Feed, Pagination
from skilltide.functions.columns import built_once, with_column_no_pushdown
from skilltide.functions.dates import iso_seconds
from skilltide.functions.json_text import (
    is_json_object,
    extract_json_objects,
    with_json_fields,
)

RESPONSE_KEY = ("pull_id", "source", "page")
FILLED = "filled"
EMPTY = "empty"
UNREADABLE = "unreadable"


def read_pages(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse and deduplicate a feed's responses, adding ``records`` and ``record_count``.

    ``status`` is filled, empty or unreadable. ``counted`` flags the responses to ingest: any
    readable response of an unpaginated feed, or a paginated feed's consecutive filled pages
    starting at page 1.
    """
    feed_df = responses_df.filter(col("source") == feed.name)
    parsed_df = with_column_no_pushdown(feed_df, "records", _parse_records(feed))
    pages_df = parsed_df.select(
        *RESPONSE_KEY,
        "pulled_at",
        "records",
        size(array_compact("records")).alias("record_count"),
        _page_status(feed).alias("status"),
    ).dropDuplicates(list(RESPONSE_KEY))
    is_accepted = (
        col("status") != UNREADABLE
        if feed.paging is None
        else _is_contiguous_from_first_page(feed.paging)
    )
    return pages_df.withColumn("counted", is_accepted)


def unpack_records(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode ``counted`` responses into one row per ``record``, with a 1-based ``element_no``."""
    accepted_df = read_pages(responses_df, feed).filter("counted")
    exploded_df = accepted_df.select(
        *RESPONSE_KEY, "pulled_at", posexplode("records").alias("element_no", "record")
    )
    return exploded_df.filter("record IS NOT NULL").withColumn(
        "element_no", col("element_no") + 1
    )


@built_once
def record_with_provenance() -> Column:
    """Return ``record`` with ``_source`` and ``_ingested_at`` set from its response's metadata."""
    provenance = {
        "_source": col("source"),
        "_ingested_at": iso_seconds(col("pulled_at")),
    }
    return with_json_fields(col("record"), provenance)


@built_once
def _parse_records(feed: Feed) -> Column:
    if feed.paging is not None:
        return extract_json_objects(col("body"), feed.paging.records_field)
    # An array response starts with a legal notice, identified by its missing key field.
    return transform(
        extract_json_objects(col("body")),
        lambda record: when(array_contains(json_object_keys(record), feed.key), record),
    )


@built_once
def _page_status(feed: Feed) -> Column:
    is_readable = col("records").isNotNull()
    if feed.paging is not None:
        is_readable |= is_json_object(col("body"))
    return (
        when(size("records") > 0, FILLED).when(is_readable, EMPTY).otherwise(UNREADABLE)
    )


def _is_contiguous_from_first_page(paging: Pagination) -> Column:
    # Bucket pages beyond the limit into separate window partitions to avoid skew from a runaway pull.
    page_bucket = ceil(col("page") / paging.max_pages)
    window = Window.partitionBy("pull_id", page_bucket).orderBy("page")
    running_filled_count = count_if(col("status") == FILLED).over(window)
    return (col("page") >= 1) & (running_filled_count == col("page"))
