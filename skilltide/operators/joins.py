"""Join helpers for large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

MAX_BROADCAST_KEYS = 5_000_000
SALT_COLUMN = "_salt"
NUM_SALT_BUCKETS = 1024

KeyFilter = Callable[[DataFrame], DataFrame]


def build_key_filter(
    keys_df: DataFrame, key_cols: Sequence[str], max_broadcast: int = MAX_BROADCAST_KEYS
) -> KeyFilter:
    """Build an approximate pre-join filter that restricts a large table to the keys in ``keys_df``.

    With at most ``max_broadcast`` keys, a broadcast semi-join on their 8-byte hashes drops unmatched
    rows before the shuffle. Otherwise the filter is a no-op and the later join does all filtering.
    """
    if keys_df.count() > max_broadcast:
        return lambda df: df
    hashes = broadcast(keys_df.select(xxhash64(*key_cols).alias("_wanted")))
    return lambda df: df.join(
        hashes, xxhash64(*key_cols) == col("_wanted"), "left_semi"
    )


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column that splits each group into even buckets by hashing ``spread_by``."""
    return df.withColumn(SALT_COLUMN, pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))


def with_group_totals(
    df: DataFrame,
    group_col: str,
    spread_by: str,
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, salting to handle skew. ``group_col`` must be non-null.

    Each aggregate pairs a function that supports two-stage aggregation (min, max, sum) with its
    input. Rows are salted by ``spread_by``; only a group's per-salt subtotals go to a single task.
    """
    salted = with_salt(df, spread_by)
    subtotals = salted.groupBy(group_col, SALT_COLUMN).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(group_col)
    group_totals = subtotals.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return salted.join(group_totals, [group_col, SALT_COLUMN]).drop(SALT_COLUMN)
