"""Ranks, top-k lists and percentiles. Orderings are total, so tie-breaking is deterministic."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from skilltide.sources.scratch import staged

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number in each group. Intended for groups of bounded size."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("position", row_number().over(window))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``position``.

    Spark applies the limit in each task before the shuffle, so groups may be of any size.
    """
    return with_rank(df, group_cols, order_by).filter(col("position") <= k)


def top_overall(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest ``order_by`` values, with their ``position``."""
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    top_k_df = (
        df.orderBy(*order_by).limit(k).agg(sort_array(collect_list(entry)).alias("all"))
    )
    ranked_df = top_k_df.select(posexplode("all").alias("place", "entry"))
    return ranked_df.select("entry.row.*", (col("place") + 1).alias("position"))


def with_running_count(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative and total counts required by :func:`percentile`.

    The input must have a count ``n`` per group and value.
    """
    window = Window.partitionBy(*group_cols)
    return histogram_df.withColumns(
        {
            "_so_far": F.sum("n").over(window.orderBy(value_col)),
            "_total": F.sum("n").over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for a group's exact nearest-rank percentile."""
    return F.min(when(col("_so_far") * 100 >= col("_total") * percent, col(value_col)))


def top_fraction_conditions(
    df: DataFrame, order_by: Sequence[str], *fractions: Fraction
) -> list[Column]:
    """Return one predicate per fraction, selecting that share of rows with the lowest sort keys.

    Row counts are exact, rounded down to whole rows. The ``order_by`` columns must be non-null and
    form a unique key. Boundaries are located from the partition sizes after a distributed sort,
    which avoids moving all rows to a single task.
    """
    indexed_df = (
        df.select(*order_by)
        .orderBy(*order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    with staged(indexed_df, "order") as sorted_df:
        partition_sizes = sorted(
            sorted_df.groupBy(shiftright("_id", _ROW_BITS)).count().collect()
        )

        def build_top_n_condition(n: int) -> Column:
            for partition_id, size in partition_sizes:
                if n < size:
                    boundary = sorted_df.filter(
                        col("_id") == (partition_id << _ROW_BITS) + n
                    ).first()
                    return struct(*order_by) < struct(
                        *(lit(boundary[c]).alias(c) for c in order_by)
                    )
                n -= size
            return lit(True)

        total_rows = sum(size for _, size in partition_sizes)
        return [
            build_top_n_condition(int(fraction * total_rows)) for fraction in fractions
        ]
