"""Dashboard metrics.

Every query takes ``counts``: rows of ``taxonomy, label, skill, n``, where a null skill marks the
label's total posting count. Stored Gold tables and ``operators.demand.label_counts`` share this
schema, and the row count is bounded by the rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from skilltide.functions.columns import collection_literal
from skilltide.operators.demand import COUNTS_SCHEMA, LABEL_KEY, is_fallback, mentions
from skilltide.operators.ranking import with_rank, top_per_group
from skilltide.rules import BROAD_FIELD, DOMAIN
from skilltide.sources.constants import create_literal_df

# Technical domains, in dashboard display order.
DISPLAYED_DOMAINS = (
    "data engineer",
    "data analyst",
    "frontend",
    "backend",
    "full-stack",
    "mobile",
)
SKILLS_PER_PANEL = 10


def filter_displayed_labels(counts: DataFrame) -> DataFrame:
    """Filter out fallback labels, which the dashboard does not show."""
    return counts.filter(~is_fallback())


def top_skills(counts: DataFrame, per_label: int = SKILLS_PER_PANEL) -> DataFrame:
    """Return the most mentioned skills per displayed label, with their rank as ``position``."""
    demand = filter_displayed_labels(counts).filter("skill IS NOT NULL")
    demand = demand.select(*LABEL_KEY, "skill", col("n").alias("mention_count"))
    return top_per_group(demand, LABEL_KEY, _mention_sort_order(), per_label)


def rank_skill_demand(counts: DataFrame) -> DataFrame:
    """Rank all skills per displayed label, adding ``position`` and ``share`` of its postings."""
    demand = mentions(filter_displayed_labels(counts), *LABEL_KEY)
    demand = demand.withColumn("share", col("mention_count") / col("posting_count"))
    return with_rank(demand, LABEL_KEY, _mention_sort_order())


def rank_labels(counts: DataFrame) -> DataFrame:
    """Rank labels, including fallbacks, by posting count within each taxonomy as ``position``."""
    label_totals = counts.filter("skill IS NULL").select(*LABEL_KEY, "n")
    return with_rank(label_totals, ["taxonomy"], [desc("n"), "label"])


def rank_gold_rows(counts: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its Gold table: summaries by count, demand by label and count."""
    is_demand = isnotnull("skill")
    sort_order = [when(is_demand, col("label")), desc("n"), "label", "skill"]
    flagged = counts.withColumn("is_demand", is_demand)
    return with_rank(flagged, ["taxonomy", "is_demand"], sort_order).drop("is_demand")


def get_display_order(
    counts: DataFrame, domains: Sequence[str] = DISPLAYED_DOMAINS
) -> DataFrame:
    """Return the displayed labels that have postings, with their dashboard ``position``."""
    label_totals = (
        filter_displayed_labels(counts)
        .filter("skill IS NULL")
        .selectExpr(*LABEL_KEY, "n AS posting_count")
    )
    return _add_display_position(label_totals, domains)


def panels(
    counts: DataFrame,
    domains: Sequence[str] = DISPLAYED_DOMAINS,
    per_label: int = SKILLS_PER_PANEL,
) -> DataFrame:
    """Build one bar chart per label: ``position``, posting count and top skills by ascending count.

    Every label in ``domains`` gets a panel, even with no postings. Fields with none are omitted.
    """
    placeholder_rows = [
        {"taxonomy": DOMAIN, "label": label, "n": 0} for label in domains
    ]
    placeholders = create_literal_df(
        counts.sparkSession, placeholder_rows, COUNTS_SCHEMA
    )
    displayed = filter_displayed_labels(counts).filter(
        (col("taxonomy") != DOMAIN) | col("label").isin(*domains)
    )

    sortable_bar = struct(-col("n"), "skill", struct("n", "skill").alias("bar"))
    skills = collect_list(when(isnotnull("skill"), sortable_bar))
    bars = F.slice(sort_array(skills), 1, per_label)["bar"]
    charts = (
        displayed.select(*placeholders.columns)
        .unionByName(placeholders)
        .groupBy(*LABEL_KEY)
        .agg(
            F.sum(when(isnull("skill"), col("n"))).alias("posting_count"),
            sort_array(bars).alias("bars"),
        )
    )
    return _add_display_position(charts, domains).selectExpr(
        *LABEL_KEY,
        "position",
        "posting_count",
        "bars.skill AS skills",
        "bars.n AS mention_counts",
    )


def headline(
    counts: DataFrame, skill_count: int, domains: Sequence[str] = DISPLAYED_DOMAINS
) -> DataFrame:
    """Return one row of totals: postings, tracked skills, domains, fields and postings with a field."""
    field_totals = counts.filter((col("taxonomy") == BROAD_FIELD) & isnull("skill"))
    classified_count = when(~is_fallback(), col("n"))
    return field_totals.agg(
        coalesce(F.sum("n"), lit(0)).alias("total_postings"),
        lit(skill_count).cast("bigint").alias("skill_count"),
        lit(len(domains)).cast("bigint").alias("domain_count"),
        count(classified_count).alias("field_count"),
        coalesce(F.sum(classified_count), lit(0)).alias("field_total_postings"),
    )


def _mention_sort_order() -> list[Column]:
    return [desc("mention_count"), col("skill")]


def _add_display_position(labels: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Rank ``domains`` first in the given order, then other labels by descending posting count."""
    domain_order = collection_literal(
        {label: index for index, label in enumerate(domains)}, "map<string, int>"
    )
    domain_index = when(
        col("taxonomy") == DOMAIN, try_element_at(domain_order, "label")
    )
    return with_rank(
        labels,
        ["taxonomy"],
        [domain_index.asc_nulls_last(), desc("posting_count"), "label"],
    )
