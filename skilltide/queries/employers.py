"""Employer analytics and detection of duplicate vacancies and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.analytics import centrality, duplicates, employers
from skilltide.dataset import open_dataset
from skilltide.rules import DOMAIN


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hiring volume, timing and focus in one row per employer."""
    return employers.build_employer_profiles(
        open_dataset(spark, data_dir).labelled_postings()
    )


def employer_weighted_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand with employers weighted equally, regardless of posting volume.

    ``weighted_share`` is the share of an employer's postings that mention the skill, averaged over
    the domain's employers.
    """
    return employers.compute_weighted_demand(
        open_dataset(spark, data_dir).labelled_postings(DOMAIN)
    )


def agency_template_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions an employer uses at least five times, and the skill counts they inflate."""
    return employers.find_reused_descriptions(
        open_dataset(spark, data_dir).tagged_postings()
    )


def employer_skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every node in the bipartite employer-skill graph.

    Edge weight is the number of the employer's postings that mention the skill. Scores sum to 1.
    """
    dataset = open_dataset(spark, data_dir)
    return centrality.compute_employer_skill_pagerank(
        dataset.tagged_postings(), dataset.skills
    )


def cross_feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find remoteok postings also listed on arbeitnow within two weeks, with the closest match.

    Postings match on employer and normalized title. These jobs are double-counted in demand.
    """
    return duplicates.find_cross_feed_matches(
        open_dataset(spark, data_dir).postings(through="company")
    )


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings relisted under a new key within thirty days of the earlier posting ending.

    Postings match on feed, employer, normalized title and location.
    """
    return duplicates.find_reposts(
        open_dataset(spark, data_dir).postings(through="location")
    )


def vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each posting to its underlying vacancy, across reposts and job boards.

    Vacancies are connected components of postings linked by the same URL, or by the same employer,
    normalized title and location.
    """
    return duplicates.vacancies(open_dataset(spark, data_dir).postings(through="url"))


def vacancy_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vacancies per skill and measure overcounting from reposts and cross-posts."""
    return duplicates.compute_demand_per_vacancy(
        open_dataset(spark, data_dir).tagged_postings()
    )
