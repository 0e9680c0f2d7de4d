"""Literal and empty DataFrames, built without a round trip through Python workers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from skilltide.functions.columns import collection_literal


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Columns missing from a row are null."""
    rows_literal = collection_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)


def or_empty_df(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    """Return ``df``, or an empty DataFrame if it is ``None`` (a table not yet written)."""
    return create_empty_df(spark, schema) if df is None else df
