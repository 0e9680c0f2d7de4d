"""Normalize each feed's raw records to a common schema. Each row is one *sighting* of a posting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from skilltide.feeds import FEEDS, Feed
from skilltide.functions.columns import built_once, quoted, with_column_no_pushdown
from skilltide.functions.dates import epoch_to_timestamp
from skilltide.functions.json_text import json_array, extract_json_fields

POSTING_KEY = ("source", "job_id")
CONTENT_COLUMNS = (
    "title",
    "company",
    "location",
    "url",
    "description",
    "tags",
    "remote",
    "posted_at",
)
INGESTION_DATE = "ingestion_date"
INGESTED_AT = "_bronze_ingested_at"
IS_OBJECT = "_is_object"


@built_once
def common_columns(feed: Feed) -> list[Column]:
    """Return expressions that map a feed's raw string fields to the key and content columns."""

    def col_or_null(name: str | None) -> Column:
        return lit(None).cast("string") if name is None else col(quoted(name))

    columns = {
        "source": lit(feed.name),
        "job_id": col_or_null(feed.key),
        "title": col_or_null(feed.title),
        "company": col_or_null(feed.company),
        "location": col_or_null(feed.location),
        "url": coalesce(*map(col_or_null, feed.urls or [None])),
        "description": col_or_null(feed.description),
        "tags": json_array(col_or_null(feed.tags)),
        "remote": (
            lit(True) if feed.always_remote else col_or_null(feed.remote) == "true"
        ),
        "posted_at": epoch_to_timestamp(col_or_null(feed.posted_at)),
    }
    return [column.alias(name) for name, column in columns.items()]


def normalize(
    raw_df: DataFrame, feed: Feed, keep: Iterable[str] = (INGESTION_DATE, INGESTED_AT)
) -> DataFrame:
    """Project raw rows to the common schema, followed by the ``keep`` columns. No rows are dropped."""
    return raw_df.select(*common_columns(feed), *keep)


def normalize_lines(
    lines_df: DataFrame, feed: Feed, keep: Iterable[str] = (INGESTION_DATE,)
) -> DataFrame:
    """Parse and normalize each ``line``, dropping lines that are not JSON objects."""
    records_df = with_json_fields(
        lines_df, "line", {field: field for field in feed.fields}
    )
    return normalize(records_df.filter(IS_OBJECT), feed, keep)


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse ``json_col`` once and add a string column for each ``{column: field}`` entry.

    Also adds ``_is_object``. When it is false, the value could not be parsed as a JSON object and
    all fields are null.
    """
    parsed_df = with_column_no_pushdown(
        df, "_values", _field_values(json_col, tuple(fields.values()))
    )
    columns = {column: expr(f"_values[{index}]") for index, column in enumerate(fields)}
    return parsed_df.withColumns({**columns, IS_OBJECT: isnotnull("_values")}).drop(
        "_values"
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_across_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Call ``build_df`` for each known feed and union the results."""
    return stack(build_df(feed) for feed in FEEDS)


@built_once
def _field_values(json_col: str, fields: tuple[str, ...]) -> Column:
    return extract_json_fields(col(json_col), fields)
