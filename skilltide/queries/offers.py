"""Salary and job type queries, based on feed-specific fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import offers
from skilltide.dataset import open_dataset
from skilltide.feeds import ARBEITNOW, REMOTEOK
from skilltide.operators.dedup import deduplicate
from skilltide.operators.enrich import enrich, label
from skilltide.rules import DOMAIN


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual salary quartiles per skill from remoteok postings that state a salary.

    A posting's salary is the exact midpoint of its first reported salary range.
    """
    dataset = open_dataset(spark, data_dir)
    sightings = dataset.sightings_of(REMOTEOK, *offers.SALARY_FIELDS)
    postings_with_salary = deduplicate(
        sightings, salary=offers.first_salary_midpoint()
    ).filter("salary IS NOT NULL")
    return offers.compute_salary_quartiles_by_skill(
        enrich(postings_with_salary, dataset.skills)
    )


def job_types_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job type shares (full time, internship, etc.) per domain for arbeitnow postings."""
    dataset = open_dataset(spark, data_dir)
    sightings = dataset.sightings_of(ARBEITNOW, offers.JOB_TYPES_FIELD)
    postings = deduplicate(sightings, job_types=offers.first_job_types())
    labelled_postings = label(postings, dataset.rules.skills, dataset.rules.domain)
    return offers.compute_job_type_shares(labelled_postings, DOMAIN)
