"""Count postings per group and skill.

Each group's total is computed in the same pass, as a row with a null ``skill``, so the expensive
upstream text processing runs once. Downstream steps see at most one row per group and dictionary
skill, regardless of skew in labels, employers or locations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from skilltide.functions.columns import collection_literal
from skilltide.operators.normalize import POSTING_KEY
from skilltide.rules import FALLBACKS, TAXONOMIES
from skilltide.sources.scratch import materialize

LABEL_KEY = ("taxonomy", "label")
COUNTS_SCHEMA = "taxonomy string, label string, skill string, n bigint"


def skill_facts(postings: DataFrame, keep: Sequence[str] = POSTING_KEY) -> DataFrame:
    """Return one row per posting and ``skill``. Postings without skills produce no rows."""
    return postings.select(*keep, explode("skills").alias("skill"))


def attach_labels(facts: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each stored skill fact to its posting's labels."""
    return facts.join(postings.select(*POSTING_KEY, *TAXONOMIES), list(POSTING_KEY))


def attach_category(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add each skill's ``category``, or null if the skill is not in the dictionary.

    ``dictionary`` is the published form of a size-checked ``SkillDictionary``, so it can be broadcast.
    """
    return df.join(broadcast(dictionary), "skill", "left").select(
        *df.columns, "category"
    )


def unpivot_labels(df: DataFrame) -> DataFrame:
    """Unpivot the label columns present in ``df`` into ``(taxonomy, label)`` rows."""
    label_cols = [name for name in TAXONOMIES if name in df.columns]
    return df.unpivot(
        [name for name in df.columns if name not in label_cols], label_cols, *LABEL_KEY
    )


def is_fallback() -> Column:
    """Return whether a ``(taxonomy, label)`` row has the fallback label, meaning no rule matched."""
    return (
        col("label")
        == collection_literal(FALLBACKS, "map<string, string>")[col("taxonomy")]
    )


def explode_skills_with_total() -> Column:
    """Explode ``skills`` into ``skill``, with an extra null row for counting the posting itself."""
    return expr("explode(concat(array(CAST(NULL AS string)), skills)) AS skill")


def count_skills(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Count postings per group and ``skill`` as ``n``. The null-skill row holds the group total."""
    exploded = postings.select(*group_cols, explode_skills_with_total())
    return exploded.groupBy(*group_cols, "skill").agg(count("*").alias("n"))


def label_counts(postings: DataFrame) -> DataFrame:
    """Apply :func:`count_skills` per taxonomy and label, producing all data for the Gold layer."""
    return count_skills(unpivot_labels(postings), *LABEL_KEY)


def label_sizes(postings: DataFrame) -> DataFrame:
    """Return only the group total rows of :func:`label_counts`. Does not require ``skills``."""
    sizes = unpivot_labels(postings).groupBy(*LABEL_KEY).agg(count("*").alias("n"))
    return sizes.select(*LABEL_KEY, lit(None).cast("string").alias("skill"), "n")


def group_total(value_col: str, *group_cols: str) -> Column:
    """Return a window expression that reads ``value_col`` from the group's null-skill row."""
    return F.max(when(isnull("skill"), col(value_col))).over(
        Window.partitionBy(*group_cols)
    )


def mentions(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Reshape :func:`count_skills` output to ``skill, mention_count, posting_count`` per group."""
    total = group_total("n", *group_cols).alias("posting_count")
    df = counts.select(*group_cols, "skill", col("n").alias("mention_count"), total)
    return df.filter("skill IS NOT NULL")


def with_market_share(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return :func:`mentions` plus ``market_mentions`` and ``market_postings`` across all groups.

    The counts are read twice, so they are materialized to avoid repeating the text processing.
    """
    counts = materialize(counts, "counts")
    per_skill = counts.groupBy("skill").agg(F.sum("n").alias("market_mentions"))
    market_totals = per_skill.agg(
        collect_list(struct("skill", "market_mentions")).alias("skills"),
        F.max(when(isnull("skill"), col("market_mentions"))).alias("market_postings"),
    ).select(inline("skills"), "market_postings")
    return mentions(counts, *group_cols).join(broadcast(market_totals), "skill")


def apply_changes(counts: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Incrementally update :func:`label_counts` output using only the changed postings.

    ``changes`` holds each posting's labels and skills in ``before`` (null for a new posting) and
    ``after``. Old values are subtracted, new values are added, and zero counts are dropped.
    """
    signed_changes = changes.selectExpr(
        "stack(2, before, -1L, after, 1L) AS (posting, n)"
    )
    postings = signed_changes.filter("posting IS NOT NULL").select("posting.*", "n")
    partial_counts = unpivot_labels(postings).select(
        *LABEL_KEY, explode_skills_with_total(), "n"
    )
    if counts is not None:
        partial_counts = partial_counts.unionByName(
            counts.select(*partial_counts.columns)
        )
    return (
        partial_counts.groupBy(*LABEL_KEY, "skill")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )
