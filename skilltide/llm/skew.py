"""Aggregations and joins for narrow rows with skewed keys.

Hot keys are detected by sampling, as in Spark's own range partitioning. Their rows avoid a shuffle
by joining to a broadcast of at most :data:`MAX_HOT_KEYS` rows; all other rows are shuffled once.
The sample affects only which path a row takes, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc

MAX_HOT_KEYS = 10_000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 4


def with_key_aggregates(rows: DataFrame, key: str, /, **aggs: Column) -> DataFrame:
    """Add aggregates over a non-null key to each row. ``rows`` should be materialized."""
    _, hot_rows, other_rows = _split_by_hot_keys(rows, key)
    key_window = Window.partitionBy(key)
    hot_aggs = hot_rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return other_rows.withColumns(
        {name: expr.over(key_window) for name, expr in aggs.items()}
    ).unionByName(hot_rows.join(broadcast(hot_aggs), key))


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a table with one narrow row per key. Both should be materialized."""
    hot_keys, hot_rows, other_rows = _split_by_hot_keys(rows, key)
    hot_lookup = broadcast(lookup.join(hot_keys, key, "left_semi"))
    return other_rows.join(lookup, key, how).unionByName(
        hot_rows.join(hot_lookup, key, how)
    )


def _split_by_hot_keys(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the hot keys (collected once so retries are consistent), their rows and the rest."""
    counts = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    frequent_keys = counts.filter(col("count") >= _MIN_SAMPLE_COUNT).orderBy(
        desc("count")
    )
    collected_keys = frequent_keys.limit(MAX_HOT_KEYS).select(key).toArrow()
    if not collected_keys.num_rows:
        return rows.select(key).limit(0), rows.limit(0), rows
    hot_keys = broadcast(rows.sparkSession.createDataFrame(collected_keys))
    return (
        hot_keys,
        rows.join(hot_keys, key, "left_semi"),
        rows.join(hot_keys, key, "left_anti"),
    )
