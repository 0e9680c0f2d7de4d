"""Skill demand queries: Gold aggregates, dashboard views and detailed breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from skilltide.analytics import dashboard, market
from skilltide.builtin_rules import build_seniority_taxonomy
from skilltide.dataset import Dataset, open_dataset
from skilltide.operators.classify import classify
from skilltide.operators.demand import LABEL_KEY
from skilltide.operators.ranking import with_rank
from skilltide.plans.gold import demand_table, summary_table
from skilltide.rules import BROAD_FIELD, DOMAIN


def top_five_skills_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested skills per technical domain, breaking ties by name."""
    return _top_skills(open_dataset(spark, data_dir), DOMAIN, 5)


def top_skills_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills for each technical domain's chart, ranked by demand."""
    return _top_skills(
        open_dataset(spark, data_dir), DOMAIN, dashboard.SKILLS_PER_PANEL
    )


def top_skills_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten skills for each broad field's chart, ranked by demand."""
    return _top_skills(
        open_dataset(spark, data_dir), BROAD_FIELD, dashboard.SKILLS_PER_PANEL
    )


def domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per domain, including the fallback label."""
    return summary_table(open_dataset(spark, data_dir).label_sizes(DOMAIN), DOMAIN)


def broad_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per broad field, including technical fields and the fallback label."""
    return summary_table(
        open_dataset(spark, data_dir).label_sizes(BROAD_FIELD), BROAD_FIELD
    )


def skill_demand_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per domain and skill, with the skill's category."""
    return demand_table(
        open_dataset(spark, data_dir).categorized_counts(DOMAIN), DOMAIN
    )


def skill_demand_by_broad_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per broad field and skill, with the skill's category."""
    return demand_table(
        open_dataset(spark, data_dir).categorized_counts(BROAD_FIELD), BROAD_FIELD
    )


def serve_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per domain for the dashboard, excluding the fallback label."""
    posting_counts = open_dataset(spark, data_dir).label_sizes(DOMAIN)
    return summary_table(dashboard.filter_displayed_labels(posting_counts), DOMAIN)


def serve_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per broad field for the dashboard, excluding the fallback label."""
    posting_counts = open_dataset(spark, data_dir).label_sizes(BROAD_FIELD)
    return summary_table(dashboard.filter_displayed_labels(posting_counts), BROAD_FIELD)


def serve_domain_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per displayed domain and skill."""
    return _displayed_skills(open_dataset(spark, data_dir), DOMAIN)


def serve_field_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per displayed broad field and skill."""
    return _displayed_skills(open_dataset(spark, data_dir), BROAD_FIELD)


def serve_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all skills within each displayed label, with their share of the label's postings."""
    return dashboard.rank_skill_demand(open_dataset(spark, data_dir).label_counts())


def domain_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains that have postings, in the dashboard's fixed order."""
    posting_counts = open_dataset(spark, data_dir).label_sizes(DOMAIN)
    return _rename_label_column(dashboard.get_display_order(posting_counts), DOMAIN)


def field_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broad fields that have postings, in dashboard order (descending count)."""
    posting_counts = open_dataset(spark, data_dir).label_sizes(BROAD_FIELD)
    return _rename_label_column(
        dashboard.get_display_order(posting_counts), BROAD_FIELD
    )


def gold_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rows within each Gold table: summaries by count, demand by label and then count."""
    return dashboard.rank_gold_rows(open_dataset(spark, data_dir).label_counts())


def panel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chart bar, ranked in plotting order (ascending mention count)."""
    bars = dashboard.top_skills(open_dataset(spark, data_dir).label_counts())
    return with_rank(bars, LABEL_KEY, ["mention_count", "skill"])


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of totals for the dashboard header."""
    dataset = open_dataset(spark, data_dir)
    return dashboard.headline(dataset.label_sizes(BROAD_FIELD), len(dataset.skills))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both taxonomies' labels by descending posting count, to sanity-check a Silver run."""
    return dashboard.rank_labels(open_dataset(spark, data_dir).label_counts())


def residual_field_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings without a technical domain, grouped by broad field."""
    return market.count_fields_without_domain(
        open_dataset(spark, data_dir).labelled_postings()
    )


def fallback_rate_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's unlabelled share; a gap between feeds may indicate missing rules."""
    return market.compute_fallback_rates(
        open_dataset(spark, data_dir).labelled_postings()
    )


def category_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by domain and skill category, with ``(all)`` subtotals for each dimension.

    A posting with three languages adds three to ``mentions`` but only one to ``postings``.
    """
    dataset = open_dataset(spark, data_dir)
    return market.build_category_rollup(
        dataset.labelled_postings(DOMAIN), dataset.skills
    )


def distinctive_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive skills per label, relative to the overall market.

    ``lift`` is the skill's share within the label divided by its share of all postings. A skill
    needs at least five postings to qualify.
    """
    return market.find_distinctive_skills(
        open_dataset(spark, data_dir).labelled_postings()
    )


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring skill pairs per domain and compare their frequency with chance."""
    return market.compute_skill_cooccurrence(
        open_dataset(spark, data_dir).labelled_postings(DOMAIN)
    )


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent skill itemsets per technical domain, with a minimum support of 5%.

    An itemset must contain at least two skills and appear in at least three postings.
    """
    return market.mine_frequent_skill_sets(
        open_dataset(spark, data_dir).labelled_postings(DOMAIN)
    )


def location_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested skills per location, compared with the overall market.

    ``location_quotient`` is the skill's share in the location divided by its share in all
    locations.
    """
    return market.rank_skills_by_location(
        open_dataset(spark, data_dir).tagged_postings()
    )


def remote_share_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's remote share, split by feed because one board is remote-only."""
    return market.compute_remote_shares(open_dataset(spark, data_dir).tagged_postings())


def skill_demand_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare skill demand in student, junior, senior and lead roles with overall demand."""
    dataset = open_dataset(spark, data_dir)
    seniority = build_seniority_taxonomy()
    return market.compute_skill_shares(
        classify(dataset.tagged_postings(), [seniority]), seniority.name
    )


def _displayed_skills(dataset: Dataset, taxonomy: str) -> DataFrame:
    demand = dashboard.filter_displayed_labels(dataset.label_counts(taxonomy)).filter(
        isnotnull("skill")
    )
    return _rename_label_column(demand, taxonomy).withColumnRenamed(
        "n", "mention_count"
    )


def _top_skills(dataset: Dataset, taxonomy: str, top_n: int) -> DataFrame:
    return _rename_label_column(
        dashboard.top_skills(dataset.label_counts(taxonomy), top_n), taxonomy
    )


def _rename_label_column(df: DataFrame, taxonomy: str) -> DataFrame:
    """Drop ``taxonomy`` and rename ``label`` to the taxonomy name. Expects a single taxonomy."""
    return df.drop("taxonomy").withColumnRenamed("label", taxonomy)
