"""Posting lifecycle analytics: daily activity, listing duration, relisting and edits.

Sightings are aggregated to at most one row per posting and day before any window runs. This bounds
each posting's window partition by the number of days, even if it has a third of all sightings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    product,
    row_number,
    sequence,
    struct,
    when,
)

from skilltide.functions.dates import days_spanned
from skilltide.operators.contents import ContentHistory
from skilltide.operators.dedup import (
    FIRST_SEEN_DATE,
    LAST_SEEN_DATE,
    days_seen,
    drop_null_keys,
    sighting_sort_key,
)
from skilltide.operators.demand import LABEL_KEY, unpivot_labels
from skilltide.operators.enrich import enrich
from skilltide.operators.normalize import INGESTION_DATE, POSTING_KEY
from skilltide.operators.ranking import percentile, with_running_count
from skilltide.rules import DOMAIN, TAXONOMIES, Rulebook

# Feeds can skip days, so a posting is considered delisted only after an absence longer than this.
GRACE_DAYS = 3


def compute_daily_activity(sightings: DataFrame) -> DataFrame:
    """Count seen, new, ending (last seen) and active postings per feed and calendar day."""
    day = col("day")
    posting_days = days_seen(sightings).selectExpr(
        "source", "array_min(days) AS first", "array_max(days) AS last", "days"
    )
    daily_counts = (
        posting_days.withColumn("day", explode("days"))
        .groupBy("source", "day")
        .agg(
            F.count("*").alias("seen_postings"),
            count_if(day == col("first")).alias("new_postings"),
            count_if(day == col("last")).alias("ending_postings"),
        )
    )
    feed_window = Window.partitionBy("source").orderBy("day")
    active_at_day_end = F.sum(col("new_postings") - col("ending_postings")).over(
        feed_window
    )
    gap_end = coalesce(date_sub(lead(day).over(feed_window), 1), day)
    date_spine = daily_counts.withColumns(
        {"staying": active_at_day_end, "quiet_until": gap_end}
    ).withColumn("date", explode(sequence(day, "quiet_until")))
    counts = {
        name: when(col("date") == day, col(name)).otherwise(0)
        for name in ("seen_postings", "new_postings", "ending_postings")
    }
    return date_spine.select(
        "source",
        col("date").alias("day"),
        *(count.alias(name) for name, count in counts.items()),
        (col("staying") + counts["ending_postings"]).alias("active_postings"),
    )


def compute_lifetimes_by_label(postings: DataFrame) -> DataFrame:
    """Summarize listing duration in days per label, with exact percentiles from a histogram."""
    lifetimes = unpivot_labels(
        postings.select(*TAXONOMIES, _lifetime_days(), "times_seen")
    )
    histogram = lifetimes.groupBy(*LABEL_KEY, "days").agg(
        F.count("*").alias("n"), F.sum("times_seen").alias("times_seen")
    )
    cumulative = with_running_count(histogram, LABEL_KEY, "days")
    return cumulative.groupBy(*LABEL_KEY).agg(
        F.sum("n").alias("postings"),
        (F.sum(col("n") * col("days")) / F.sum("n")).alias("mean_days"),
        percentile("days", 50).alias("median_days"),
        percentile("days", 90).alias("p90_days"),
        F.max("days").alias("max_days"),
        (F.sum("times_seen") / F.sum("n")).alias("mean_times_seen"),
    )


def survival(postings: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Compute the Kaplan-Meier curve per domain; postings that are still listed are censored."""
    cohorts = postings.groupBy("source", DOMAIN, LAST_SEEN_DATE, _lifetime_days()).agg(
        F.count("*").alias("n")
    )
    latest_feed_date = F.max(LAST_SEEN_DATE).over(Window.partitionBy("source"))
    closed_count = when(
        datediff(latest_feed_date, LAST_SEEN_DATE) > grace_days, col("n")
    ).otherwise(0)
    histogram = (
        cohorts.withColumn("closed", closed_count)
        .groupBy(DOMAIN, "days")
        .agg(F.sum("n").alias("n"), F.sum("closed").alias("closed"))
    )
    domain_window = Window.partitionBy(DOMAIN)
    at_risk = F.sum("n").over(domain_window.orderBy(desc("days"))).alias("at_risk")
    survival_prob = product(1 - col("closed") / col("at_risk")).over(
        domain_window.orderBy("days")
    )
    return histogram.select(DOMAIN, "days", at_risk, "closed").withColumn(
        "survival", survival_prob
    )


def listing_spells(sightings: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Sessionize each posting's days into spells, splitting on gaps longer than ``grace_days``."""
    posting_window = Window.partitionBy(*POSTING_KEY).orderBy("day")
    posting_days = days_seen(sightings).select(
        *POSTING_KEY, explode("days").alias("day")
    )
    gaps = posting_days.withColumn(
        "gap", datediff("day", lag("day").over(posting_window))
    )
    is_relisted = col("gap") > grace_days
    spell_no = (count_if(is_relisted).over(posting_window) + 1).cast("int")
    return (
        gaps.withColumn("spell_no", spell_no)
        .groupBy(*POSTING_KEY, "spell_no")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").alias("days_seen"),
            F.max(when(is_relisted, col("gap"))).alias("gap_days"),
        )
    )


def build_content_versions(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of posting content; each version is valid until the next starts."""
    history = ContentHistory(sightings)
    posting_window = Window.partitionBy(*POSTING_KEY).orderBy("valid_from")
    has_changed = ~col("digest").eqNullSafe(lag("digest").over(posting_window))
    daily = history.earliest_per("valid_from", col(INGESTION_DATE)).withColumn(
        "edited", has_changed
    )
    versions = daily.filter("edited").select(
        *POSTING_KEY,
        row_number().over(posting_window).alias("version_no"),
        "valid_from",
        lead("valid_from").over(posting_window).alias("valid_to"),
        "digest",
    )
    return history.with_content(versions)


def detect_edit_drift(sightings: DataFrame, rules: Rulebook) -> DataFrame:
    """Find postings whose skills or labels differ between their first and last sightings.

    Only postings whose text changed are enriched, with both versions kept in the same row.
    """

    def extract_text_fields(sighting: Column) -> Column:
        return struct(
            *(sighting[name].alias(name) for name in ("title", "description", "tags"))
        )

    def enrich_version(df: DataFrame, version: str, other: str) -> DataFrame:
        enriched = enrich(
            df.select(*POSTING_KEY, other, f"{version}.*"),
            rules.skills,
            rules.taxonomies,
        )
        return enriched.select(
            *POSTING_KEY, other, struct(*TAXONOMIES, "skills").alias(version)
        )

    version_pairs = drop_null_keys(sightings).groupBy("job_id", "source")
    version_pairs = version_pairs.agg(
        extract_text_fields(F.min(sighting_sort_key())).alias("old"),
        extract_text_fields(F.max(sighting_sort_key())).alias("new"),
    )
    enriched_pairs = enrich_version(
        enrich_version(version_pairs.filter("old != new"), "old", other="new"),
        "new",
        other="old",
    )
    return enriched_pairs.filter("old != new").selectExpr(
        *POSTING_KEY,
        "old.domain AS first_domain",
        "new.domain AS last_domain",
        "old.broad_field AS first_field",
        "new.broad_field AS last_field",
        "sort_array(array_except(new.skills, old.skills)) AS skills_added",
        "sort_array(array_except(old.skills, new.skills)) AS skills_removed",
    )


def _lifetime_days() -> Column:
    return days_spanned(col(FIRST_SEEN_DATE), col(LAST_SEEN_DATE)).alias("days")
