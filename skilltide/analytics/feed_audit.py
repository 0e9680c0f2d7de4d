"""Feed data quality checks: pull completeness, daily delivery, and values Silver cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from skilltide.feeds import ARBEITNOW, FEEDS, REMOTEOK, Feed
from skilltide.functions.columns import collection_literal, quoted
from skilltide.functions.dates import utc_day
from skilltide.functions.text import is_blank
from skilltide.operators.dedup import days_seen, drop_null_keys
from skilltide.operators.normalize import (
    INGESTION_DATE,
    INGESTED_AT,
    POSTING_KEY,
    union_across_feeds,
    normalize,
)
from skilltide.operators.unpack import FILLED, UNREADABLE, read_pages
from skilltide.sources.bronze import CORRUPT_RECORD, SOURCE_FILE, BronzeTable
from skilltide.sources.landing import file_name

TOTAL = "total"


def compute_pull_counts(responses: DataFrame) -> DataFrame:
    """Count records and shards (counted responses) per pull and known feed, plus a total per pull."""
    record_count = when(col("counted"), col("record_count")).otherwise(0)
    per_feed = (
        _get_known_feed_pages(responses)
        .groupBy("pull_id", "source")
        .agg(
            F.min("pulled_at").alias("pulled_at"),
            F.sum(record_count).alias("records"),
            count_if("counted").alias("shards"),
        )
    )
    pull_started_at = F.min("pulled_at").over(Window.partitionBy("pull_id"))
    return (
        per_feed.withColumn(INGESTION_DATE, utc_day(pull_started_at))
        .filter("source IS NOT NULL")
        .withColumn("source", explode(array("source", lit(TOTAL))))
        .groupBy("pull_id", "source", INGESTION_DATE)
        .agg(F.sum("records").alias("records"), F.sum("shards").alias("shards"))
    )


def check_pull_completeness(
    responses: DataFrame, array_feed: Feed = REMOTEOK, paged_feed: Feed = ARBEITNOW
) -> DataFrame:
    """Report each pull's array feed status, pagination stop reason, and counted and ignored pages."""
    max_pages = paged_feed.paging.max_pages
    status = col("status")
    is_counted = col("counted")
    is_array, is_paged = (
        col("source") == feed.name for feed in (array_feed, paged_feed)
    )
    is_unfilled = is_paged & col("page").between(1, max_pages) & (status != FILLED)
    pulls = _get_known_feed_pages(responses).groupBy("pull_id")
    pulls = pulls.agg(
        bool_or(when(is_array, is_counted)).alias("array_readable"),
        count_if(is_paged & is_counted).alias("pages_counted"),
        F.min(when(is_unfilled, struct("page", "status"))).alias("first_unfilled"),
        count_if(is_paged & (status == FILLED) & ~is_counted).alias("pages_ignored"),
    )
    is_readable = col("array_readable")
    array_status = (
        when(is_readable, "ok").when(~is_readable, UNREADABLE).otherwise("absent")
    )
    stop_reason = (
        when(col("pages_counted") == max_pages, "page_limit")
        .when(
            expr("first_unfilled.page = pages_counted + 1"),
            col("first_unfilled.status"),
        )
        .otherwise("absent")
    )
    return pulls.select(
        "pull_id",
        array_status.alias("array_status"),
        "pages_counted",
        stop_reason.alias("stop_reason"),
        "pages_ignored",
    )


def compute_backlog_impact(pending: DataFrame, stored: DataFrame) -> DataFrame:
    """Report how ingesting the ``pending`` landed sightings will affect those already ``stored``.

    Counts total, new and backdated postings per feed and day. An existing posting is backdated when
    its first pending day precedes its first stored day, which means its content will be replaced.
    """
    existing = (
        drop_null_keys(stored)
        .groupBy(*POSTING_KEY)
        .agg(F.min(INGESTION_DATE).alias("known_since"))
    )
    postings = days_seen(pending).join(existing, list(POSTING_KEY), "left")
    is_first = col(INGESTION_DATE) == array_min("days")
    return (
        postings.withColumn(INGESTION_DATE, explode("days"))
        .groupBy("source", INGESTION_DATE)
        .agg(
            count("*").alias("postings"),
            count_if(is_first & isnull("known_since")).alias("new_postings"),
            count_if(is_first & (col(INGESTION_DATE) < col("known_since"))).alias(
                "backdated_postings"
            ),
        )
    )


def count_rows_per_file(table: BronzeTable) -> DataFrame:
    """Count total and corrupt rows per source file in a Bronze table."""
    source = lit(table.feed.name).alias("source")
    per_file = table.read().groupBy(
        source, INGESTION_DATE, file_name(col(SOURCE_FILE)).alias("file_name")
    )
    return per_file.agg(
        count("*").alias("row_count"), count(CORRUPT_RECORD).alias("corrupt_count")
    )


def compute_field_completeness(table: BronzeTable) -> DataFrame:
    """Return non-null and null row counts and the first populated day for each field a feed sent."""
    columns = table.field_columns()
    values = expr(f"array({', '.join(map(quoted, columns.values()))})")
    field_values = table.read().select(
        INGESTION_DATE, posexplode(values).alias("place", "value")
    )
    has_value = isnotnull("value")
    counts = field_values.groupBy("place").agg(
        count_if(has_value).alias("filled_rows"),
        count_if(~has_value).alias("null_rows"),
        F.min(when(has_value, col(INGESTION_DATE))).alias("first_day"),
    )
    field = get(collection_literal(list(columns), "array<string>"), "place").alias(
        "field"
    )
    return counts.select(
        lit(table.feed.name).alias("source"), field, *counts.columns[1:]
    )


def flag_quality_issues(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return each Bronze row's key and lineage columns, with one flag per data quality issue."""
    flags = {
        "is_corrupt": isnotnull(CORRUPT_RECORD),
        "has_tags": isnotnull(feed.tags),
        "has_time": isnotnull(feed.posted_at),
    }
    lineage_cols = (INGESTION_DATE, INGESTED_AT, SOURCE_FILE)
    return normalize(
        bronze.withColumns(flags), feed, keep=(*lineage_cols, *flags)
    ).select(
        "source",
        "job_id",
        *lineage_cols,
        "is_corrupt",
        is_blank(col("title")).alias("blank_title"),
        (col("has_tags") & isnull("tags")).alias("bad_tags"),
        (col("has_time") & isnull("posted_at")).alias("bad_time"),
    )


def build_quality_profile(flagged: DataFrame) -> DataFrame:
    """Count the :func:`flag_quality_issues` rows that Silver drops or partly nulls, per feed and day."""
    has_key = isnotnull("job_id")
    issue_flags = ("blank_title", "bad_tags", "bad_time")
    return flagged.groupBy("source", INGESTION_DATE).agg(
        count("*").alias("row_count"),
        count_if("is_corrupt").alias("corrupt_rows"),
        count_if(~has_key).alias("null_key_rows"),
        count_distinct("job_id").alias("postings"),
        (count("job_id") - count_distinct("job_id")).alias("repeat_rows"),
        *(count_if(has_key & col(flag)).alias(f"{flag}_rows") for flag in issue_flags),
    )


def build_delivery_calendar(flagged: DataFrame) -> DataFrame:
    """Report delivery status (missing, late or ok) and metrics per feed for every day in the history."""
    delay_days = datediff(utc_day(col(INGESTED_AT)), INGESTION_DATE)
    metrics = struct(
        count("*").alias("row_count"),
        count_distinct(SOURCE_FILE).alias("files"),
        count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    daily = flagged.groupBy("source", col(INGESTION_DATE).alias("day")).agg(
        metrics.alias("figures")
    )
    per_day = daily.groupBy("day").agg(
        map_from_entries(collect_list(struct("source", "figures"))).alias("feeds")
    )
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    days = posexplode(sequence("day", "quiet_until")).alias("days_since", "day")
    date_spine = per_day.withColumn("quiet_until", gap_end).select(days, "feeds")
    date_spine = date_spine.withColumn(
        "feeds", when(col("days_since") == 0, col("feeds"))
    )
    feed_days = date_spine.withColumn(
        "source", explode(lit([feed.name for feed in FEEDS]))
    )
    feed_days = feed_days.withColumn("figures", try_element_at("feeds", "source"))
    status = when(isnull("row_count"), "missing").when(col("late_rows") > 0, "late")
    return (
        feed_days.select("source", "day", "figures.*")
        .withColumn("status", status.otherwise("ok"))
        .fillna(0, ["row_count", "files", "late_rows"])
    )


def _get_known_feed_pages(responses: DataFrame) -> DataFrame:
    """Return the pages of all known feeds, plus only the pull ID and timestamp for unknown feeds."""
    known_pages = union_across_feeds(
        lambda feed: read_pages(responses, feed).drop("records")
    )
    unknown_responses = responses.filter(
        ~col("source").isin([feed.name for feed in FEEDS])
    )
    return known_pages.unionByName(
        unknown_responses.select("pull_id", "pulled_at"), allowMissingColumns=True
    )
