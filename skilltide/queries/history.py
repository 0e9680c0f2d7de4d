"""Skill demand trends and posting lifecycle queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import lifecycle, trends
from skilltide.dataset import open_dataset
from skilltide.rules import DOMAIN
from skilltide.sources.scratch import new_scratch_path
from skilltide.sources.tables import Table


def skill_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings per week, domain and skill, with a week-over-week comparison.

    A posting belongs to the week in which it was first seen.
    """
    return trends.compute_weekly_demand(
        open_dataset(spark, data_dir).labelled_postings(DOMAIN)
    )


def active_skill_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active postings per day, domain and skill, with a weekly average.

    A posting is active from its first-seen date to its last-seen date, including any gaps.
    """
    return trends.compute_active_demand(
        open_dataset(spark, data_dir).labelled_postings(DOMAIN)
    )


def rising_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by their gain in share of new postings versus the previous four weeks.

    The 28-day periods are counted back from the last observed date. Using shares prevents growth
    in a job board's volume from being mistaken for growth in demand.
    """
    dataset = open_dataset(spark, data_dir)
    _, end_date = trends.get_observed_period(dataset.sightings())
    return trends.rank_rising_skills(dataset.tagged_postings(), end_date)


def forecast_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four weeks of demand per domain and skill using a linear trend.

    The trend is fitted to all complete weeks. At least two are required to produce a forecast.
    """
    dataset = open_dataset(spark, data_dir)
    period = trends.get_observed_period(dataset.sightings())
    return trends.forecast_demand(dataset.labelled_postings(DOMAIN), *period)


def gold_history_backfill(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite ``table`` with historical end-of-week snapshots of skill demand by domain.

    Gold keeps no history, so the snapshots are reconstructed from each row's ingestion time.
    """
    dataset = open_dataset(spark, data_dir)
    snapshots = trends.build_weekly_demand_snapshots(dataset.sightings(), dataset.rules)
    return Table(spark, table or new_scratch_path(spark, "demand-history")).replace(
        snapshots
    )


def posting_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seen, new, ending and active postings per feed and day."""
    return lifecycle.compute_daily_activity(open_dataset(spark, data_dir).sightings())


def posting_lifetime_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting lifetimes for each domain and broad field."""
    return lifecycle.compute_lifetimes_by_label(
        open_dataset(spark, data_dir).labelled_postings()
    )


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per domain, the probability that a posting stays listed for more than N days.

    Uses the Kaplan-Meier estimator. A posting seen within three days of its feed's last date is
    treated as still open (right-censored).
    """
    return lifecycle.survival(open_dataset(spark, data_dir).labels(DOMAIN))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting's sightings into listing periods, with the gaps between them.

    A period ends when the next sighting is more than three days later.
    """
    return lifecycle.listing_spells(open_dataset(spark, data_dir).sightings())


def posting_versions(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite ``table`` with every version of each posting, not just its first-seen content."""
    versions = lifecycle.build_content_versions(
        open_dataset(spark, data_dir).sightings()
    )
    return Table(spark, table or new_scratch_path(spark, "posting-versions")).replace(
        versions
    )


def edit_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose skills or labels would change if their latest version were used."""
    dataset = open_dataset(spark, data_dir)
    return lifecycle.detect_edit_drift(dataset.sightings(), dataset.rules)
