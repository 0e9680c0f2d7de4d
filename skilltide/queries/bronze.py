"""Bronze ingestion and data quality audits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skilltide.analytics import feed_audit
from skilltide.dataset import Dataset, open_dataset
from skilltide.feeds import ARBEITNOW, FEEDS, REMOTEOK, get_feed_by_name
from skilltide.operators.normalize import INGESTION_DATE, union_across_feeds
from skilltide.plans.warehouse import Warehouse
from skilltide.sources.bronze import CORRUPT_RECORD, PROVENANCE_COLUMNS, SOURCE_FILE
from skilltide.sources.landing import LandingZone, file_name
from skilltide.sources.scratch import new_scratch_path, temporary_folder
from skilltide.streaming.ingest import ingest
from skilltide.streaming.replay import simulate_ingest_failure, restore_in_waves


def bronze_ingest_remoteok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed remoteok files into an empty Bronze table, and return its rows.

    Fields are stored as strings. Lines that are not JSON objects go to ``_corrupt_record``.
    """
    return _ingest_feed(open_dataset(spark, data_dir), REMOTEOK.name)


def bronze_ingest_arbeitnow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed arbeitnow files into an empty Bronze table, and return its rows.

    Fields are stored as strings. Lines that are not JSON objects go to ``_corrupt_record``.
    """
    return _ingest_feed(open_dataset(spark, data_dir), ARBEITNOW.name)


def bronze_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery and return the Bronze row count for each landed file.

    Files arrive in batches with their original modification times, and ingestion stops after each
    batch. One run is interrupted and restarted, and a final run finds no new files.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with _empty_landing(spark) as landing:
        interrupted = False
        for _ in restore_in_waves(
            open_dataset(spark, data_dir).table("landing_lines"), landing
        ):
            for feed in FEEDS:
                interrupted = interrupted or simulate_ingest_failure(
                    landing, warehouse.bronze(feed)
                )
            warehouse.ingest(landing)
        warehouse.ingest(landing)
    return union_across_feeds(
        lambda feed: feed_audit.count_rows_per_file(warehouse.bronze(feed))
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files in two runs and report each field's first appearance and completeness."""
    archive = open_dataset(spark, data_dir).table("landing_lines")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with _empty_landing(spark) as landing:
        for _ in restore_in_waves(archive, landing, waves=2):
            warehouse.ingest(landing)
    return union_across_feeds(
        lambda feed: feed_audit.compute_field_completeness(warehouse.bronze(feed))
    )


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows that Silver drops and the values it cannot parse, per feed and day."""
    return feed_audit.build_quality_profile(
        _inspect_feeds(open_dataset(spark, data_dir))
    )


def feed_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether Bronze data is missing, late or on time for each feed and day."""
    return feed_audit.build_delivery_calendar(
        _inspect_feeds(open_dataset(spark, data_dir))
    )


@contextmanager
def _empty_landing(spark: SparkSession) -> Iterator[LandingZone]:
    with temporary_folder(spark, "landing") as folder:
        yield LandingZone(spark, folder)


def _ingest_feed(dataset: Dataset, feed_name: str) -> DataFrame:
    feed = get_feed_by_name(feed_name)
    table = Warehouse(
        dataset.spark, new_scratch_path(dataset.spark, "warehouse")
    ).bronze(feed)
    with _empty_landing(dataset.spark) as landing:
        landing.restore(
            dataset.table("landing_lines").filter(col("source") == feed.name)
        )
        ingest(landing, table)
    lineage = (
        CORRUPT_RECORD,
        INGESTION_DATE,
        file_name(col(SOURCE_FILE)).alias("file_name"),
    )
    return table.read().select(*feed.fields, *PROVENANCE_COLUMNS, *lineage)


def _inspect_feeds(dataset: Dataset) -> DataFrame:
    return union_across_feeds(
        lambda feed: feed_audit.flag_quality_issues(dataset.bronze(feed), feed)
    )
