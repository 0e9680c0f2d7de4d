"""Queries that load saved job board responses into the landing zone and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skilltide.analytics import feed_audit
from skilltide.dataset import Dataset, open_dataset
from skilltide.feeds import ARBEITNOW, REMOTEOK, Feed
from skilltide.functions.dates import iso_seconds, minute_stamp, utc_day
from skilltide.operators.normalize import (
    INGESTION_DATE,
    union_across_feeds,
    with_json_fields,
)
from skilltide.operators.unpack import (
    RESPONSE_KEY,
    record_with_provenance,
    unpack_records,
)
from skilltide.plans.quarantine import quarantine_lines
from skilltide.sources.landing import LandingZone
from skilltide.sources.scratch import new_scratch_path


def unpack_array_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the array feed's responses, skipping the leading legal notice.

    A record is any object with an ``id`` key, even if null. Responses are deduplicated.
    """
    return _unpack_feed_records(open_dataset(spark, data_dir), REMOTEOK)


def unpack_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from the paginated feed, up to each pull's first gap or the page limit.

    A gap is a missing, unparseable or empty page. Later pages are ignored even if they have data.
    """
    return _unpack_feed_records(open_dataset(spark, data_dir), ARBEITNOW)


def tag_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance fields (feed and pull time) added to each record before landing."""
    responses = open_dataset(spark, data_dir).table("feed_responses")
    records = union_across_feeds(lambda feed: unpack_records(responses, feed))
    lines = records.withColumn("line", record_with_provenance())
    provenance = with_json_fields(
        lines, "line", {"_source": "_source", "_ingested_at": "_ingested_at"}
    )
    return provenance.select(*RESPONSE_KEY, "element_no", "_source", "_ingested_at")


def run_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pull's start time as a partition date, record timestamp and report timestamp."""
    started_at = F.min("pulled_at")
    pulls = open_dataset(spark, data_dir).table("feed_responses").groupBy("pull_id")
    return pulls.agg(
        utc_day(started_at).alias(INGESTION_DATE),
        iso_seconds(started_at).alias("ingested_at"),
        minute_stamp(started_at).alias("report_stamp"),
    )


def land_feed_responses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all saved responses to ``folder`` as JSON Lines, and read the lines back.

    Records are unchanged apart from ``_source`` and ``_ingested_at``, so every downstream step can
    be replayed from them.
    """
    landing = LandingZone(spark, folder or new_scratch_path(spark, "landing"))
    landing.land(open_dataset(spark, data_dir).table("feed_responses"))

    def read_lines(feed: Feed) -> DataFrame:
        fields = {"job_id": feed.key, "_ingested_at": "_ingested_at"}
        return with_json_fields(landing.lines(feed), "line", fields)

    return union_across_feeds(read_lines).select(
        "source", INGESTION_DATE, "job_id", "_ingested_at", "line"
    )


def landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and shards in each pull, per feed and in total.

    A shard is a response whose records were extracted.
    """
    return feed_audit.compute_pull_counts(
        open_dataset(spark, data_dir).table("feed_responses")
    )


def pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pull is complete and, if not, why it stopped and what it missed."""
    return feed_audit.check_pull_completeness(
        open_dataset(spark, data_dir).table("feed_responses")
    )


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived landing files and read them directly into the common schema."""
    landing = LandingZone(spark, new_scratch_path(spark, "landing"))
    landing.restore(open_dataset(spark, data_dir).table("landing_lines"))
    return landing.sightings()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed lines and return them with their rejection reason.

    The reasons, in order of precedence, are an unknown feed, a blank line, malformed JSON and a
    missing key. Valid lines are written unchanged alongside the quarantined ones.
    """
    lines = open_dataset(spark, data_dir).table("landing_lines")
    return quarantine_lines(lines, new_scratch_path(spark, "quarantine"))


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, new and backdated postings in files awaiting ingestion, per feed and day.

    A posting is backdated if a pending record predates its first stored day. Ingesting that record
    will replace the posting's content.
    """
    dataset = open_dataset(spark, data_dir)
    lines = dataset.table("landing_lines")

    def extract_keys(feed: Feed) -> DataFrame:
        return with_json_fields(
            lines.filter(col("source") == feed.name), "line", {"job_id": feed.key}
        )

    return feed_audit.compute_backlog_impact(
        union_across_feeds(extract_keys), dataset.sightings()
    )


def _unpack_feed_records(dataset: Dataset, feed: Feed) -> DataFrame:
    records = unpack_records(dataset.table("feed_responses"), feed)
    parsed_records = with_json_fields(
        records, "record", {"job_id": feed.key, "title": feed.title}
    )
    return parsed_records.select(
        "pull_id", "page", "element_no", "job_id", "title", "record"
    )
