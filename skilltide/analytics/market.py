"""Skill demand analytics by label, category, location, remote status and skill combination.

Every function expects one row per posting, with ``skills`` and any other columns it references.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    grouping,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from skilltide.concurrency import run_concurrently
from skilltide.functions.columns import collection_literal
from skilltide.functions.text import fold
from skilltide.operators.classify import is_unclassified
from skilltide.operators.demand import (
    LABEL_KEY,
    count_skills,
    is_fallback,
    label_counts,
    mentions,
    skill_facts,
    explode_skills_with_total,
    with_market_share,
)
from skilltide.operators.normalize import stack
from skilltide.operators.ranking import with_rank, top_per_group
from skilltide.rules import BROAD_FIELD, DOMAIN, NO_DOMAIN, NO_FIELD, SkillDictionary
from skilltide.sources.constants import create_empty_df
from skilltide.sources.scratch import materialize

ALL = "(all)"


def count_fields_without_domain(postings: DataFrame) -> DataFrame:
    """Count postings with no technical domain per broad field, ranked by descending count."""
    no_domain = postings.filter(col(DOMAIN) == NO_DOMAIN)
    field_counts = no_domain.groupBy(DOMAIN, BROAD_FIELD).agg(count("*").alias("n"))
    return with_rank(field_counts, [DOMAIN], [desc("n"), BROAD_FIELD]).drop(DOMAIN)


def compute_fallback_rates(postings: DataFrame) -> DataFrame:
    """Compute how often each feed's postings are missing a domain, a broad field or both."""
    counts = postings.groupBy("source").agg(
        count("*").alias("postings"),
        count_if(col(DOMAIN) == NO_DOMAIN).alias("no_domain"),
        count_if(col(BROAD_FIELD) == NO_FIELD).alias("no_field"),
        count_if(is_unclassified()).alias("no_label"),
    )
    return counts.selectExpr(
        "*",
        "no_domain / postings AS no_domain_share",
        "no_label / postings AS no_label_share",
    )


def build_category_rollup(
    postings: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Count mentions, postings and skills per domain and category, with subtotals and a total.

    Each posting is counted only on its first skill, overall or within a category. This turns
    distinct posting counts into plain sums and avoids shuffling the posting key.
    """
    category_map = collection_literal(dictionary.categories, "map<string, string>")
    categories = transform("skills", lambda skill: category_map[skill])
    facts = postings.withColumn("categories", categories).select(
        DOMAIN, "categories", posexplode("skills").alias("place", "skill")
    )
    category = get("categories", "place")
    per_skill = facts.groupBy(DOMAIN, category.alias("category"), "skill").agg(
        count("*").alias("mentions"),
        count_if(col("place") == 0).alias("first_of_posting"),
        count_if(array_position("categories", category) == col("place") + 1).alias(
            "first_of_category"
        ),
    )
    is_subtotal = grouping("category") == 1
    posting_count = when(is_subtotal, F.sum("first_of_posting")).otherwise(
        F.sum("first_of_category")
    )
    totals = per_skill.cube(DOMAIN, "category").agg(
        F.sum("mentions").alias("mentions"),
        posting_count.alias("postings"),
        size(collect_set("skill")).cast("bigint").alias("skills"),
    )
    return totals.filter("mentions > 0").fillna(ALL, [DOMAIN, "category"])


def find_distinctive_skills(
    postings: DataFrame, top_n: int = 10, min_postings: int = 5
) -> DataFrame:
    """Return each label's top skills by ``lift``, the ratio of label share to market share."""
    demand = with_market_share(label_counts(postings), *LABEL_KEY)
    demand = demand.filter(~is_fallback() & (col("mention_count") >= min_postings))
    # Within a label, lift sorts the same as mention_count / market_mentions. Unlike a double, a
    # decimal scaled by 10^24 distinguishes any two unequal ratios of counts below a trillion.
    scaled = expr(
        "CAST(mention_count AS decimal(12, 0)) * CAST(1E24BD AS decimal(25, 0))"
    )
    exact_lift = scaled / col("market_mentions").cast("decimal(13, 0)")
    order_by = [exact_lift.desc(), desc("mention_count"), "skill"]
    top_skills = top_per_group(demand, LABEL_KEY, order_by, top_n)
    return top_skills.select(
        *LABEL_KEY, "skill", "mention_count", _lift().alias("lift"), "position"
    )


def rank_skills_by_location(postings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each location's top skills with their location quotient (local / overall share)."""
    with_location = postings.withColumn("place", fold(col("location"))).filter(
        "place IS NOT NULL"
    )
    demand = with_market_share(count_skills(with_location, "place"), "place")
    top_skills = top_per_group(
        demand, ["place"], [desc("mention_count"), "skill"], top_n
    )
    quotient = _lift().alias("location_quotient")
    return top_skills.select(
        "place", "skill", "mention_count", "posting_count", quotient, "position"
    )


def compute_remote_shares(postings: DataFrame) -> DataFrame:
    """Count remote, on-site and unspecified postings per feed and skill, with the remote share."""
    remote = col("remote")
    facts = skill_facts(postings, keep=("source", "remote"))
    counts = facts.groupBy("source", "skill").agg(
        count_if(remote).alias("remote_postings"),
        count_if(~remote).alias("onsite_postings"),
        count_if(remote.isNull()).alias("unknown_postings"),
    )
    known_count = col("remote_postings") + col("onsite_postings")
    return counts.withColumn("remote_share", try_divide("remote_postings", known_count))


def compute_skill_shares(postings: DataFrame, group_col: str) -> DataFrame:
    """Compute each skill's ``share`` of a group's postings and ``lift`` over its overall share."""
    demand = with_market_share(count_skills(postings, group_col), group_col)
    share = (col("mention_count") / col("posting_count")).alias("share")
    return demand.select(
        group_col, "skill", "mention_count", share, _lift().alias("lift")
    )


def compute_skill_cooccurrence(postings: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, Jaccard index and lift of each skill pair per domain.

    Avoids a self-join on postings by generating pairs once per distinct skill array in a domain.
    The array length is bounded by the size of the skill dictionary.
    """
    skill_lists = materialize(
        postings.groupBy(DOMAIN, "skills").agg(count("*").alias("n")), "lists"
    )
    later_skills = F.filter("skills", lambda skill: skill > col("skill_a"))
    pairs = (
        skill_lists.withColumn("skill_a", explode("skills"))
        .withColumn("skill_b", explode(later_skills))
        .groupBy(DOMAIN, "skill_a", "skill_b")
        .agg(F.sum("n").alias("together"))
    )
    grouped_skills = skill_lists.select(
        DOMAIN, explode_skills_with_total(), "n"
    ).groupBy(DOMAIN, "skill")
    per_skill = mentions(grouped_skills.agg(F.sum("n").alias("n")), DOMAIN)
    skill_a_counts = per_skill.toDF(DOMAIN, "skill_a", "count_a", "postings")
    skill_b_counts = per_skill.drop("posting_count").toDF(DOMAIN, "skill_b", "count_b")
    return (
        pairs.join(broadcast(skill_a_counts), [DOMAIN, "skill_a"])
        .join(broadcast(skill_b_counts), [DOMAIN, "skill_b"])
        .selectExpr(
            *pairs.columns,
            "count_a",
            "count_b",
            "together / (count_a + count_b - together) AS jaccard",
            "double(together) * postings / (double(count_a) * count_b) AS lift",
        )
    )


def mine_frequent_skill_sets(
    postings: DataFrame, min_support: Fraction = Fraction(1, 20), min_postings: int = 3
) -> DataFrame:
    """Mine frequent itemsets of two or more skills for each technical domain.

    Parallel FP-growth runs separately per domain because each has its own support threshold.
    """
    spark = postings.sparkSession
    technical_postings = postings.filter(col(DOMAIN) != NO_DOMAIN)
    baskets = materialize(technical_postings.select(DOMAIN, "skills"), "baskets")

    def mine_domain(domain: str, posting_count: int) -> DataFrame:
        min_count = max(math.ceil(min_support * posting_count), min_postings)
        # FPGrowth rounds its count threshold up, so subtract 0.5 to get exactly min_count.
        fp_growth = FPGrowth(
            itemsCol="skills", minSupport=(min_count - 0.5) / posting_count
        )
        itemsets = fp_growth.fit(baskets.filter(col(DOMAIN) == domain)).freqItemsets
        return itemsets.filter("size(items) > 1").select(
            lit(domain).alias(DOMAIN),
            array_join(sort_array("items"), ", ").alias("skill_set"),
            size("items").alias("set_size"),
            col("freq").alias("postings"),
            (col("freq") / posting_count).alias("support"),
        )

    domain_counts = baskets.groupBy(DOMAIN).count().filter(col("count") >= min_postings)
    results = run_concurrently(
        spark, [partial(mine_domain, *row) for row in domain_counts.collect()]
    )
    schema = (
        "domain string, skill_set string, set_size int, postings bigint, support double"
    )
    return stack([create_empty_df(spark, schema), *results])


def _lift() -> Column:
    return expr("(mention_count / posting_count) / (market_mentions / market_postings)")
