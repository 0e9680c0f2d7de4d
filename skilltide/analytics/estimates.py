"""Sketch- and sample-based estimates of metrics that are too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    shiftrightunsigned,
    struct,
    transform,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

from skilltide.analytics.employers import with_employer
from skilltide.functions.columns import collection_literal
from skilltide.functions.dates import week_start
from skilltide.functions.text import fold
from skilltide.operators.dedup import FIRST_SEEN_DATE, deduplicate, drop_null_keys
from skilltide.operators.demand import count_skills, skill_facts
from skilltide.operators.enrich import enrich
from skilltide.operators.normalize import INGESTION_DATE, INGESTED_AT, POSTING_KEY
from skilltide.rules import SkillDictionary

# 2^14 HyperLogLog buckets: at most 16 KiB per sketch, for a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Enough counters to keep each tag's count error below 0.05 percent of the total.
_MAX_TRACKED_TAGS = 10_000


def build_daily_posting_sketches(sightings: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the postings seen per feed and day, to store and merge later."""
    return (
        drop_null_keys(sightings)
        .groupBy("source", INGESTION_DATE)
        .agg(_build_hll_sketch("job_id").alias("sketch"))
    )


def estimate_distinct_postings(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct postings per feed by week, month and overall."""
    day = col(INGESTION_DATE)
    null_date = lit(None).cast("date")
    period_starts = {
        "week": week_start(day),
        "month": trunc(day, "month"),
        "all": null_date,
    }
    periods = sketches.withColumns(period_starts).unpivot(
        sketches.columns, list(period_starts), "grain", "start"
    )
    merged = periods.groupBy("source", "grain", "start").agg(
        coalesce("start", F.min(day)).alias("period_start"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("postings"),
    )
    return merged.drop("start")


def estimate_employers_per_skill(tagged: DataFrame) -> DataFrame:
    """Return the exact posting count and approximate distinct employer count per month and skill."""
    monthly = with_employer(tagged).withColumn(
        "month_start", trunc(FIRST_SEEN_DATE, "month")
    )
    facts = skill_facts(monthly, keep=("month_start", "employer"))
    return facts.groupBy("month_start", "skill").agg(
        count("*").alias("mention_count"),
        hll_sketch_estimate(_build_hll_sketch("employer")).alias("employers"),
    )


def estimate_ingestion_latency(
    sightings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-feed percentiles of the seconds from publication to first Bronze ingestion."""
    postings = deduplicate(sightings, picked_up=F.min(INGESTED_AT))
    delays = postings.withColumn(
        "delay", unix_seconds("picked_up") - unix_seconds("posted_at")
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    per_feed = (
        delays.filter("delay IS NOT NULL")
        .groupBy("source")
        .agg(
            count("*").alias("postings"),
            percentile_approx("delay", quantiles, _PERCENTILE_ACCURACY).alias("delays"),
        )
    )
    delay_by_percentile = map_from_arrays(lit(list(percentiles)), "delays")
    exploded = per_feed.select(
        "*", explode(delay_by_percentile).alias("percentile", "delay_seconds")
    )
    return exploded.select("source", "percentile", "postings", "delay_seconds")


def estimate_frequent_tags(postings: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return tags estimated to make up at least ``min_share`` of their feed's tag occurrences.

    Each task keeps a fixed-size frequent-items sketch, so the full vocabulary is never shuffled.
    """
    tags = array_distinct(array_compact(transform("tags", fold)))
    max_frequent_tags = int(1 / min_share) + 1
    top_tags = expr(f"approx_top_k(tag, {max_frequent_tags}, {_MAX_TRACKED_TAGS})")
    per_feed = (
        postings.select("source", explode(tags).alias("tag"))
        .groupBy("source")
        .agg(top_tags.alias("leaders"), count("*").alias("total"))
    )
    tag_counts = per_feed.select(
        "source", inline("leaders").alias("tag", "postings"), "total"
    )
    return tag_counts.filter(col("postings") >= min_share * col("total"))


def estimate_skill_shares(
    sightings: DataFrame, dictionary: SkillDictionary, sample_rate: float = 0.1
) -> DataFrame:
    """Estimate each skill's share of postings from a deterministic hash-based sample.

    Sampling depends only on the posting key, so it can be applied at the scan. All sightings of a
    posting are included or excluded together, and excluded rows are never shuffled or enriched.
    """
    hash_fraction = shiftrightunsigned(xxhash64(*POSTING_KEY), 11) / 2.0**53
    counts = count_skills(
        enrich(deduplicate(sightings.filter(hash_fraction < sample_rate)), dictionary)
    )
    skill_entry = when(isnotnull("skill"), struct("skill", "n"))
    sample_stats = counts.agg(
        coalesce(F.max(when(isnull("skill"), col("n"))), lit(0)).alias("sample_size"),
        map_from_entries(collect_list(skill_entry)).alias("found"),
    )
    all_skills = explode(collection_literal(dictionary.names, "array<string>"))
    return sample_stats.withColumn("skill", all_skills).selectExpr(
        "skill",
        "sample_size",
        "coalesce(try_element_at(found, skill), 0) AS sample_mentions",
        "try_divide(sample_mentions, sample_size) AS share",
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash first: the sketch ignores empty strings, which are valid keys.
    return hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K)
