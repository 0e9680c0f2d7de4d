"""Build a gap-filled time series from dated deltas, without exploding each posting by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_sub,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    struct,
)


def count_active(
    intervals_df: DataFrame,
    group_cols: Sequence[str],
    start: Column,
    stop: Column,
    step_days: int = 1,
) -> DataFrame:
    """Count ``active`` intervals (``start <= day < stop``) per group and ``day``, omitting zeros.

    Each interval emits +1 at its start and -1 at its stop. These deltas are first aggregated per
    day, so the size of each window partition is bounded by the number of calendar days.
    """
    endpoints = (
        struct(day.alias("day"), lit(delta).alias("change"))
        for day, delta in ((start, 1), (stop, -1))
    )
    deltas_df = intervals_df.select(*group_cols, inline(array(*endpoints)))
    daily_deltas_df = deltas_df.groupBy(*group_cols, "day").agg(
        F.sum("change").alias("change")
    )
    window = Window.partitionBy(*group_cols).orderBy("day")
    running_totals_df = daily_deltas_df.withColumns(
        {
            "active": F.sum("change").over(window),
            "next_change": lead("day").over(window),
        }
    )
    step = expr(f"INTERVAL {step_days} DAYS")
    days = sequence("day", date_sub("next_change", step_days), step)
    return running_totals_df.filter("active > 0").select(
        explode(days).alias("day"), *group_cols, "active"
    )
