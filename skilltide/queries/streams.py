"""Streaming jobs that replay stored history. Each returns the final state of its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.dataset import open_dataset
from skilltide.sources.scratch import new_scratch_path
from skilltide.streaming.demand import DemandTracker
from skilltide.streaming.monitors import OverlapMonitor, VolumeMonitor
from skilltide.streaming.postings import ExpiryTracker, PostingTracker
from skilltide.streaming.records import enrich_landed_lines
from skilltide.streaming.replay import replay_bronze


def stream_posting_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per posting, handling late and duplicate sightings."""
    tracker = PostingTracker(spark, new_scratch_path(spark, "posting-state"))
    replay_bronze(open_dataset(spark, data_dir), tracker.catch_up)
    return tracker.read()


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish skill demand per domain after every micro-batch, counting each posting once."""
    dataset = open_dataset(spark, data_dir)
    tracker = DemandTracker(
        spark, new_scratch_path(spark, "skill-demand"), dataset.rules
    )
    replay_bronze(dataset, tracker.catch_up)
    return tracker.read()


def stream_posting_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings that have been absent from their feed for more than three days.

    The flag clears if the posting reappears. Expiry uses the feed's latest date, not wall time.
    """
    tracker = ExpiryTracker(spark, new_scratch_path(spark, "posting-expiry"))
    replay_bronze(
        open_dataset(spark, data_dir), tracker.catch_up, lambda feed: [feed.key]
    )
    return tracker.read()


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings and distinct postings per feed over a seven-day sliding window."""
    monitor = VolumeMonitor(spark, new_scratch_path(spark, "feed-volume"))
    replay_bronze(
        open_dataset(spark, data_dir), monitor.catch_up, lambda feed: [feed.key]
    )
    return monitor.read()


def stream_cross_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs listed on both boards on the same day, regardless of arrival order."""
    monitor = OverlapMonitor(spark, new_scratch_path(spark, "feed-overlap"))
    dataset = open_dataset(spark, data_dir)
    replay_bronze(
        dataset, monitor.catch_up, lambda feed: [feed.key, feed.title, feed.company]
    )
    return monitor.read()


def stream_enrich_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich landed records with skills and labels on arrival, without waiting for a rebuild."""
    dataset = open_dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "enriched-records")
    return enrich_landed_lines(
        dataset.stream("landing_lines"), output_dir, dataset.rules
    )
