"""Machine learning queries that validate the rules and suggest additions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skilltide.dataset import open_dataset
from skilltide.learning import classifiers, clusters, discovery
from skilltide.operators.enrich import flag_unclassified


def learn_domain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's domain with a model trained on human reviews rather than the rules.

    Reviewed postings are split chronologically: the oldest 80% for training, the rest for testing.
    """
    dataset = open_dataset(spark, data_dir)
    postings = dataset.postings(through="tags")
    return classifiers.learn_domains(postings, dataset.table("posting_reviews"))


def suggest_broad_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a broad field for each unlabelled posting using a model trained on labelled ones.

    The reviewed ``verdict`` is included for comparison only and does not affect the suggestion.
    """
    dataset = open_dataset(spark, data_dir)
    return classifiers.suggest_fields(
        dataset.labelled_postings(), dataset.table("posting_reviews")
    )


def cluster_unclassified_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unlabelled postings and summarize each cluster as a candidate for a new field."""
    dataset = open_dataset(spark, data_dir)
    members = clusters.cluster_unclassified(
        flag_unclassified(dataset.postings(), dataset.rules)
    )
    return clusters.describe_clusters(members)


def discover_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new tools and spellings: out-of-dictionary terms used in the same contexts as skills."""
    dataset = open_dataset(spark, data_dir)
    return discovery.discover_terms(dataset.tagged_postings(), dataset.skills)
