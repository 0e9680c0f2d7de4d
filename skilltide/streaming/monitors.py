"""Streaming monitors for feed volume over sliding windows and for overlap between feeds.

Both compute exact distinct counts and accept arbitrarily late rows, so streaming state would have
to retain every posting and date indefinitely. Instead, they append those rows to a narrow log and
recompute only the dates a batch affects, so cost scales with the batch, not the full history.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    flatten,
    isnull,
    least,
    lit,
    struct,
    transform,
)

from skilltide.feeds import FEEDS
from skilltide.functions.columns import with_column_no_pushdown
from skilltide.functions.text import fold
from skilltide.operators.dedup import days_seen, drop_null_keys
from skilltide.operators.normalize import INGESTION_DATE, POSTING_KEY
from skilltide.sources.constants import or_empty_df
from skilltide.sources.tables import KeyedTable, VersionStore
from skilltide.streaming.runner import run_available_now


class VolumeMonitor:
    """Counts sightings and distinct postings per feed over windows that slide by one day."""

    SCHEMA = "source string, window_start date, sightings bigint, null_key_rows bigint, postings bigint"

    def __init__(self, spark: SparkSession, base_dir: str, window_days: int = 7):
        self.spark = spark
        self.window_days = window_days
        self._checkpoint = f"{base_dir}/checkpoint"
        self._log = _DailyBatchLog(spark, f"{base_dir}/log")
        self._windows = VersionStore(spark, f"{base_dir}/windows")

    def catch_up(self, sightings: DataFrame) -> None:
        """Process all new rows in the sightings stream, then stop."""
        run_available_now(
            sightings.select(*POSTING_KEY, INGESTION_DATE),
            self._checkpoint,
            self._store,
        )

    def read(self, as_of_batch_id: int | None = None) -> DataFrame:
        """Return the latest window counts, or the counts as of the given batch."""
        return or_empty_df(
            self.spark, self._windows.read_latest(as_of_batch_id), self.SCHEMA
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        offsets = [timedelta(days=offset) for offset in range(self.window_days)]
        batch_dates = self._log.append(batch_id, batch_df)
        window_starts = {day - offset for day in batch_dates for offset in offsets}
        window_dates = {start + offset for start in window_starts for offset in offsets}

        is_affected = _is_in_dates("window_start", window_starts)
        recomputed_df = self._count_windows(
            self._log.read(window_dates, batch_id)
        ).filter(is_affected)
        unchanged_df = self.read(batch_id - 1).filter(~is_affected)
        self._windows.write(batch_id, unchanged_df.unionByName(recomputed_df))

    def _count_windows(self, sightings: DataFrame) -> DataFrame:
        """Compute window counts, pre-aggregating by day and by posting before exploding windows."""

        def get_window_starts(day: Column) -> Column:
            return array(*(date_sub(day, offset) for offset in range(self.window_days)))

        daily_counts_df = sightings.groupBy("source", INGESTION_DATE).agg(
            get_window_starts(col(INGESTION_DATE)).alias("windows"),
            count("*").alias("sightings"),
            count_if(isnull("job_id")).alias("null_key_rows"),
        )
        window_starts = array_distinct(flatten(transform("days", get_window_starts)))
        posting_windows_df = days_seen(sightings).select(
            "source", window_starts.alias("windows")
        )
        return (
            daily_counts_df.unionByName(posting_windows_df, allowMissingColumns=True)
            .withColumn("window_start", explode("windows"))
            .groupBy("source", "window_start")
            .agg(
                F.sum("sightings").alias("sightings"),
                F.sum("null_key_rows").alias("null_key_rows"),
                count_if(isnull(INGESTION_DATE)).alias("postings"),
            )
        )


class OverlapMonitor:
    """Finds jobs listed on every board on the same day with the same employer and title.

    Feeds are aggregated rather than joined, so a job that an agency lists a million times on both
    boards needs only two counters. Unmatched rows stay in the log, so they can still match when
    the other feed's rows arrive.
    """

    JOB = (INGESTION_DATE, "employer", "job_title")
    COUNTS = {feed.name: f"{feed.name}_postings" for feed in FEEDS}

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._checkpoint = f"{base_dir}/checkpoint"
        self._log = _DailyBatchLog(spark, f"{base_dir}/log")
        self._matches = KeyedTable(spark, f"{base_dir}/matches", self.JOB)

    def catch_up(self, sightings: DataFrame) -> None:
        """Process all new rows in the sightings stream, then stop."""
        run_available_now(
            drop_null_keys(sightings).select(
                *POSTING_KEY, INGESTION_DATE, "company", "title"
            ),
            self._checkpoint,
            self._store,
        )

    def read(self) -> DataFrame:
        """Return the matches found so far, with the posting count for each board."""
        count_fields = ", ".join(f"{column} bigint" for column in self.COUNTS.values())
        schema = (
            f"{INGESTION_DATE} date, employer string, job_title string, {count_fields}"
        )
        return or_empty_df(self.spark, self._matches.read_if_written(), schema)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        normalized_names = struct(
            fold(col("company")).alias("employer"),
            fold(col("title")).alias("job_title"),
        )
        normalized_df = with_column_no_pushdown(
            batch_df, "names", normalized_names
        ).select(*POSTING_KEY, INGESTION_DATE, "names.*")
        batch_dates = self._log.append(batch_id, normalized_df.dropna())
        count_exprs = (
            count_if(col("source") == feed_name).alias(column)
            for feed_name, column in self.COUNTS.items()
        )
        job_counts_df = (
            self._log.read(batch_dates, batch_id)
            .distinct()
            .groupBy(*self.JOB)
            .agg(*count_exprs)
        )
        self._matches.amend(
            batch_id, job_counts_df.filter(least(*self.COUNTS.values()) > 0)
        )


class _DailyBatchLog:
    """Stores the rows of every micro-batch for lookup by ingestion date."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = VersionStore(spark, path)

    def append(self, batch_id: int, batch_df: DataFrame) -> list[date]:
        """Write a batch, overwriting any earlier attempt, and return its distinct dates."""
        return (
            self._batches.write(batch_id, batch_df)
            .agg(collect_set(INGESTION_DATE))
            .first()[0]
        )

    def read(self, dates: Collection[date], as_of_batch_id: int) -> DataFrame:
        """Read rows for ``dates``. Batches span few days, so Parquet statistics skip most files."""
        batch_ids = self._batches.numbers(through=as_of_batch_id)
        return self._batches.read(*batch_ids).filter(
            _is_in_dates(INGESTION_DATE, dates)
        )


def _is_in_dates(column: str, dates: Collection[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{column} IN ({date_literals})") if dates else lit(False)
