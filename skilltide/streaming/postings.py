"""Streaming jobs that track each posting's current state and expiry status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_add

from skilltide.analytics.lifecycle import GRACE_DAYS
from skilltide.functions.dates import days_spanned
from skilltide.operators.dedup import drop_null_keys, posting_columns
from skilltide.operators.normalize import CONTENT_COLUMNS, INGESTION_DATE, POSTING_KEY
from skilltide.sources.constants import or_empty_df
from skilltide.sources.tables import REMOVED, KeyedTable, VersionStore
from skilltide.streaming.first_sightings import FirstSightingStore
from skilltide.streaming.runner import run_available_now, run_available_now_stateful


class PostingTracker:
    """Tracks first-seen content and recurrence per posting, regardless of arrival order.

    Each batch upserts a narrow row per changed posting, and writes content only for postings
    that are new or replaced.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._checkpoint = f"{base_dir}/checkpoint"
        self._postings = FirstSightingStore(spark, base_dir, count_days=True)

    def catch_up(self, sightings: DataFrame) -> None:
        """Process all new rows in the sightings stream, then stop."""
        run_available_now(sightings, self._checkpoint, self._store)

    def read(self) -> DataFrame:
        """Return one row per posting seen so far."""
        return self._postings.read().select(
            *POSTING_KEY, *CONTENT_COLUMNS, *posting_columns(content=())
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._postings.advance(batch_df, batch_id)


class ExpiryTracker:
    """Flags postings as expired once absent beyond the grace period, and unflags any that reappear.

    Expiry is measured against the feed's latest ingestion date (the ``clock`` column). A posting
    can expire without receiving a new row, so open postings are carried over between batches.
    Batch cost scales with the number of open and updated postings, not the full history.
    """

    SCHEMA = (
        "source string, job_id string, last_seen date, expired_on date, listed_days int"
    )

    def __init__(
        self, spark: SparkSession, base_dir: str, grace_days: int = GRACE_DAYS
    ):
        self.spark = spark
        self.grace_days = grace_days
        self._checkpoint = f"{base_dir}/checkpoint"
        self._flags = KeyedTable(spark, f"{base_dir}/flags", POSTING_KEY)
        self._watched = VersionStore(spark, f"{base_dir}/watched")

    def catch_up(self, sightings: DataFrame) -> None:
        """Process all new rows in the sightings stream, then stop."""
        date_range_exprs = F.min(INGESTION_DATE).alias("first_seen"), F.max(
            INGESTION_DATE
        ).alias("last_seen")
        run_available_now_stateful(
            drop_null_keys(sightings).groupBy(*POSTING_KEY).agg(*date_range_exprs),
            self._checkpoint,
            self._store,
        )

    def read(self) -> DataFrame:
        """Return the currently expired postings."""
        return or_empty_df(self.spark, self._flags.read_if_written(), self.SCHEMA)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        tracked_df = updates_df
        previous_df = self._watched.read_latest(through=batch_id - 1)
        if previous_df is not None:
            open_df = (
                self._judged(previous_df).filter("is_open").select(*updates_df.columns)
            )
            date_range_exprs = F.min("first_seen").alias("first_seen"), F.max(
                "last_seen"
            ).alias("last_seen")
            tracked_df = (
                updates_df.unionByName(open_df)
                .groupBy(*POSTING_KEY)
                .agg(*date_range_exprs)
            )
        flags_df = self._judged(self._watched.write(batch_id, tracked_df)).select(
            *POSTING_KEY,
            "last_seen",
            "expired_on",
            days_spanned(col("first_seen"), col("last_seen")).alias("listed_days"),
            col("is_open").alias(REMOVED),
        )
        self._flags.amend(batch_id, flags_df)

    def _judged(self, tracked_df: DataFrame) -> DataFrame:
        # The posting with a feed's latest date is still open, so tracked_df always includes it.
        latest_dates_df = tracked_df.groupBy("source").agg(
            F.max("last_seen").alias("clock")
        )
        return (
            tracked_df.join(broadcast(latest_dates_df), "source")
            .withColumn("expired_on", date_add("last_seen", self.grace_days + 1))
            .withColumn("is_open", col("clock") < col("expired_on"))
        )
