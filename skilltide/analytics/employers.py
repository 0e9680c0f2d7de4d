"""Employer profiles and the effect of high-volume employers on demand metrics.

The employer key is skewed: one agency may account for a third of all postings. Each report therefore
pre-aggregates by employer and value, leaving an employer at most one row per skill, field or feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from skilltide.functions.columns import with_column_no_pushdown
from skilltide.functions.text import fold
from skilltide.operators.dedup import FIRST_SEEN_DATE, LAST_SEEN_DATE
from skilltide.operators.demand import (
    count_skills,
    group_total,
    explode_skills_with_total,
)
from skilltide.operators.normalize import POSTING_KEY
from skilltide.rules import BROAD_FIELD, DOMAIN, NO_DOMAIN, NO_FIELD


def with_employer(postings: DataFrame) -> DataFrame:
    """Add the normalized company name as ``employer`` and drop postings without one."""
    return postings.withColumn("employer", fold(col("company"))).filter(
        "employer IS NOT NULL"
    )


def build_employer_profiles(postings: DataFrame, top_skills: int = 5) -> DataFrame:
    """Summarize each employer: posting counts, feeds, date range, main field and top skills."""

    def build_facet(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("value"))

    def collect_by_frequency(kind: str) -> Column:
        is_match = (col("kind") == kind) & isnotnull("value")
        return sort_array(collect_list(when(is_match, struct(-col("n"), "value"))))[
            "value"
        ]

    facets = concat(
        array(build_facet("feed", col("source"))),
        array(build_facet("field", nullif(BROAD_FIELD, lit(NO_FIELD)))),
        transform("skills", lambda skill: build_facet("skill", skill)),
    )
    exploded = with_employer(postings).select(
        "employer", DOMAIN, FIRST_SEEN_DATE, LAST_SEEN_DATE, inline(facets)
    )
    per_facet = exploded.groupBy("employer", "kind", "value").agg(
        count("*").alias("n"),
        count_if(col(DOMAIN) != NO_DOMAIN).alias("technical"),
        F.min(FIRST_SEEN_DATE).alias("first_day"),
        F.max(LAST_SEEN_DATE).alias("last_day"),
    )
    is_feed = col("kind") == "feed"
    return per_facet.groupBy("employer").agg(
        F.sum(when(is_feed, col("n"))).alias("postings"),
        count_if(is_feed).alias("feeds"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(when(is_feed, col("technical"))).alias("technical_postings"),
        get(collect_by_frequency("field"), 0).alias("main_field"),
        F.slice(collect_by_frequency("skill"), 1, top_skills).alias("top_skills"),
    )


def compute_weighted_demand(postings: DataFrame) -> DataFrame:
    """Compute skill demand per domain with employers weighted equally, plus its concentration."""
    counts = count_skills(with_employer(postings), DOMAIN, "employer")
    employer_shares = counts.withColumn(
        "vote", col("n") / group_total("n", DOMAIN, "employer")
    )
    per_skill = employer_shares.groupBy(DOMAIN, "skill").agg(
        F.sum("n").alias("mention_count"),
        count("*").alias("employers"),
        (F.max("n") / F.sum("n")).alias("top_employer_share"),
        F.sum("vote").alias("votes"),
    )
    employer_count = group_total("employers", DOMAIN)
    weighted = per_skill.withColumn("weighted_share", col("votes") / employer_count)
    return weighted.filter("skill IS NOT NULL").drop("votes")


def find_reused_descriptions(postings: DataFrame, min_postings: int = 5) -> DataFrame:
    """Find descriptions an employer reuses across postings, and the skills common to all of them.

    Each is identified by its lowest posting key. Only its SHA-256 digest is shuffled, not the text.
    """
    template_key = ("employer", "digest")
    digest = unhex(sha2(fold(col("description_clean")), 256))
    hashed = with_column_no_pushdown(with_employer(postings), "digest", digest)
    exploded = hashed.filter("digest IS NOT NULL").select(
        *template_key, *POSTING_KEY, "title", explode_skills_with_total()
    )

    is_total = isnull("skill")
    per_title = exploded.groupBy(
        *template_key, "skill", when(is_total, fold(col("title"))).alias("title")
    )
    per_title = per_title.agg(
        count("*").alias("n"),
        F.min(when(is_total, struct(*POSTING_KEY))).alias("least"),
    )
    per_skill = per_title.groupBy(*template_key, "skill").agg(
        F.sum("n").alias("n"),
        count("title").alias("titles"),
        F.min("least").alias("least"),
    )
    frequent = per_skill.filter(col("n") >= min_postings)
    shared = frequent.withColumn("postings", group_total("n", *template_key)).filter(
        "n = postings"
    )
    templates = shared.groupBy(*template_key, "postings").agg(
        F.min("least").alias("least"),
        F.max("titles").alias("titles"),
        sort_array(collect_list("skill")).alias("shared_skills"),
    )
    return templates.select(
        "least.*", "employer", "postings", "titles", "shared_skills"
    )
