"""Convert Spark and DuckDB results to Python values for comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from skilltide.queries import sql


def reference_sql_result(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql.statement(query_name)).to_arrow_table()


def reference_sql_rows(query_name: str, data_dir: str) -> list[dict[str, Any]]:
    return reference_sql_result(query_name, data_dir).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalized to UTC."""
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in _to_arrow(result)
    )
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ in the last digit."""
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    actual_table = _to_arrow(actual)
    assert _column_types(actual_table) == _column_types(expected)
    expected_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in collect_sorted_rows(expected)
    ]
    assert collect_sorted_rows(actual_table) == expected_rows


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], values: Sequence[Any]
) -> list[Any]:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": values}))
    # Shuffle so the expression runs in tasks; the optimizer would fold it on a local relation.
    indexed_df = df.withColumn("place", monotonically_increasing_id()).repartition(2)
    results = collect_sorted_rows(
        indexed_df.select("place", column_fn(col("value")).alias("result"))
    )
    return [result for _, result in sorted(results)]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
