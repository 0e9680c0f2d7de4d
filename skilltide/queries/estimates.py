"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import estimates
from skilltide.dataset import open_dataset
from skilltide.sources.scratch import new_scratch_path
from skilltide.sources.tables import Table


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, monthly and total distinct postings from stored sketches per feed and day.

    The standard error is below 1%, and no period requires rescanning the sightings.
    """
    sketches = estimates.build_daily_posting_sketches(
        open_dataset(spark, data_dir).sightings()
    )
    stored_sketches = Table(spark, new_scratch_path(spark, "posting-sketches")).replace(
        sketches
    )
    return estimates.estimate_distinct_postings(stored_sketches)


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers per skill and month."""
    return estimates.estimate_employers_per_skill(
        open_dataset(spark, data_dir).tagged_postings()
    )


def approx_pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 latency from publication to Bronze ingestion."""
    return estimates.estimate_ingestion_latency(
        open_dataset(spark, data_dir).sightings()
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tags per feed: all with at least 1% of tag occurrences, none below 0.5%."""
    return estimates.estimate_frequent_tags(
        open_dataset(spark, data_dir).postings(through="tags")
    )


def sampled_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's share of postings from a 10% sample.

    Sampling is deterministic, and skill matching runs only on the sampled postings.
    """
    dataset = open_dataset(spark, data_dir)
    return estimates.estimate_skill_shares(dataset.sightings(), dataset.skills)
