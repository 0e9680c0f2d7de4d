"""The landing zone: JSON Lines files under ``source=<feed>/ingestion_date=<day>/``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    replace,
    substring_index,
    try_url_decode,
)

from skilltide.feeds import FEEDS, Feed
from skilltide.functions.dates import utc_day
from skilltide.operators.normalize import (
    INGESTION_DATE,
    union_across_feeds,
    normalize_lines,
)
from skilltide.operators.unpack import record_with_provenance, unpack_records
from skilltide.sources.archive import archived_name_from_path, restore_files
from skilltide.sources.bronze import SOURCE_FILE
from skilltide.sources.constants import create_empty_df
from skilltide.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Files

log = logging.getLogger(__name__)

_LINES_SCHEMA = (
    f"source string, {INGESTION_DATE} date, {SOURCE_FILE} string, line string"
)
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


class LandingZone:
    """A directory of raw records, one per line, partitioned by feed and UTC date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = str(path).rstrip("/")
        self._files = Files(spark, self.folder)

    def land(self, responses_df: DataFrame) -> dict[str, int]:
        """Write the records from saved responses and return per-feed and total counts.

        Only the partitions being written are overwritten; all others are left unchanged.
        """
        records_df = union_across_feeds(lambda feed: unpack_records(responses_df, feed))
        lines_df = records_df.select(
            "source",
            utc_day(col("pulled_at")).alias(INGESTION_DATE),
            record_with_provenance().alias("line"),
        )
        observation = Observation()
        feed_counts = (
            count_if(col("source") == feed.name).alias(feed.name) for feed in FEEDS
        )
        writer = lines_df.observe(
            observation, *feed_counts, count("*").alias("total")
        ).write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("source", INGESTION_DATE).text(self.folder)
        log.info("records landed: %s", observation.get)
        return observation.get

    def restore(self, archive_df: DataFrame) -> int:
        """Restore archived lines to their original files and return the file count."""
        return restore_files(archive_df, self.folder)

    def lines(self, feed: Feed) -> DataFrame:
        """Read a feed's lines as ``source, ingestion_date, _source_file, line``."""
        feed_dir = f"{self.folder}/source={feed.name}"
        if not any(
            name.startswith(f"{INGESTION_DATE}=")
            for name in self._files.names_in(feed_dir)
        ):
            return create_empty_df(self.spark, _LINES_SCHEMA)
        return _with_source_metadata(
            self.spark.read.options(**_READ_OPTIONS).text(self._days(feed)), feed
        )

    def stream_lines(
        self, feed: Feed, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Like :meth:`lines`, but as a stream that processes each file once, regardless of age."""
        reader = self.spark.readStream.options(
            **_READ_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _with_source_metadata(reader.text(self._days(feed)), feed)

    def sightings(self) -> DataFrame:
        """Read the parseable records of all known feeds in the common schema, bypassing Bronze."""
        return union_across_feeds(lambda feed: normalize_lines(self.lines(feed), feed))

    def _days(self, feed: Feed) -> str:
        return f"{self.folder}/source={feed.name}/{INGESTION_DATE}=*"


def file_name(source_file: Column) -> Column:
    """Return the original name of a ``_source_file``, undoing URI and archive-restore escaping."""
    basename = _unescape_file_name(
        _unescape_file_name(substring_index(source_file, "/", -1))
    )
    return coalesce(archived_name_from_path(source_file), basename)


def _with_source_metadata(text_df: DataFrame, feed: Feed) -> DataFrame:
    path = col("_metadata.file_path")
    ingestion_date = substring_index(
        substring_index(path, f"/{INGESTION_DATE}=", -1), "/", 1
    )
    return text_df.select(
        lit(feed.name).alias("source"),
        ingestion_date.cast("date").alias(INGESTION_DATE),
        path.alias(SOURCE_FILE),
        col("value").alias("line"),
    )


def _unescape_file_name(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
