"""Streaming state that tracks each posting's earliest sighting across micro-batches.

A narrow state table (the ledger) stores the sighting's time, its content digest and the ID of the
batch that wrote the content. This avoids shuffling or writing the text of later duplicates, and
stored text is read only to break ties on ingestion date and timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from skilltide.operators.dedup import (
    aggregate_sightings,
    content_digest,
    get_sighting_content,
    drop_null_keys,
)
from skilltide.operators.joins import build_key_filter
from skilltide.operators.normalize import (
    CONTENT_COLUMNS,
    INGESTION_DATE,
    INGESTED_AT,
    POSTING_KEY,
)
from skilltide.sources.constants import create_empty_df, or_empty_df
from skilltide.sources.scratch import cached
from skilltide.sources.tables import KeyedTable, VersionStore

_LEDGER_SCHEMA = (
    f"source string, job_id string, since struct<{INGESTION_DATE}: date, {INGESTED_AT}: timestamp>, "
    "days array<date>, digest binary, batch bigint"
)
_CONTENTS_SCHEMA = (
    "source string, job_id string, title string, company string, location string, url string, "
    "description string, tags array<string>, remote boolean, posted_at timestamp, batch bigint"
)


class FirstSightingStore:
    """Ledger and content tables under one directory. ``count_days`` also tracks the dates seen."""

    def __init__(self, spark: SparkSession, path: str, count_days: bool):
        self.spark = spark
        self._count_days = count_days
        self._ledger = KeyedTable(spark, f"{path}/ledger", POSTING_KEY)
        self._contents = VersionStore(spark, f"{path}/contents")

    def read(self) -> DataFrame:
        """Return each posting's key, first-seen content and ``days``."""
        ledger_df = or_empty_df(
            self.spark, self._ledger.read_if_written(), _LEDGER_SCHEMA
        )
        postings_df = ledger_df.join(
            self._stored_in(self._contents.numbers()), [*POSTING_KEY, "batch"]
        )
        return postings_df.select(*POSTING_KEY, *CONTENT_COLUMNS, "days")

    def advance(self, sightings_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch into the state, overwriting any previous attempt at that batch.

        Returns the key and content of new and updated postings; ``replaced`` flags the updates.
        """
        days = collect_set(when(lit(self._count_days), col(INGESTION_DATE))).alias(
            "days"
        )
        grouped = drop_null_keys(sightings_df).groupBy(*POSTING_KEY)
        with cached(
            grouped.agg(F.min(struct(INGESTION_DATE, INGESTED_AT)).alias("since"), days)
        ) as incoming_df:
            ledger_df = self._ledger.read_if_written(
                batch_id - 1, only=build_key_filter(incoming_df, POSTING_KEY)
            )
            state = struct("since", "days", "digest", "batch").alias("stored")
            ledger_df = or_empty_df(self.spark, ledger_df, _LEDGER_SCHEMA).select(
                *POSTING_KEY, state
            )
            with cached(
                incoming_df.join(ledger_df, list(POSTING_KEY), "left")
            ) as joined_df:
                contents_df = self._contents.write(
                    batch_id, self._new_contents(sightings_df, joined_df)
                )
                self._ledger.amend(
                    batch_id, _ledger_changes(joined_df, contents_df, batch_id)
                )
        return contents_df

    def _new_contents(self, sightings_df: DataFrame, joined_df: DataFrame) -> DataFrame:
        candidates_df = joined_df.filter(
            "stored IS NULL OR since <= stored.since"
        ).drop("days")
        earliest_df = aggregate_sightings(
            build_key_filter(candidates_df, POSTING_KEY)(sightings_df)
        ).join(candidates_df, list(POSTING_KEY))
        content = get_sighting_content("earliest")
        precedes_stored = expr("since < stored.since") | (
            content < col("stored_content")
        )
        return (
            earliest_df.join(self._tied_contents(joined_df), list(POSTING_KEY), "left")
            .withColumn("digest", content_digest(content))
            .filter(
                isnull("stored") | (precedes_stored & expr("digest != stored.digest"))
            )
            .select(
                *POSTING_KEY,
                *(f"earliest.{name}" for name in CONTENT_COLUMNS),
                "digest",
                isnotnull("stored").alias("replaced"),
            )
        )

    def _tied_contents(self, joined_df: DataFrame) -> DataFrame:
        """Read stored content for tie-breaking, scanning only the batches that contain it."""
        tied_df = joined_df.filter("since = stored.since").select(
            *POSTING_KEY, "stored.batch"
        )
        batch_ids = [row.batch for row in tied_df.select("batch").distinct().collect()]
        stored_df = self._stored_in(batch_ids).join(
            tied_df, tied_df.columns, "left_semi"
        )
        return stored_df.select(
            *POSTING_KEY, struct(*CONTENT_COLUMNS).alias("stored_content")
        )

    def _stored_in(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self.spark, _CONTENTS_SCHEMA)
        return self._contents.read_numbered(*batch_ids).withColumnRenamed(
            "_version", "batch"
        )


def _ledger_changes(
    joined_df: DataFrame, contents_df: DataFrame, batch_id: int
) -> DataFrame:
    content_updates_df = contents_df.select(
        *POSTING_KEY, "digest", lit(batch_id).cast("bigint").alias("batch")
    )
    state = struct(
        least("since", "stored.since").alias("since"),
        coalesce(array_union("stored.days", "days"), "days").alias("days"),
        *(coalesce(name, f"stored.{name}").alias(name) for name in ("digest", "batch")),
    )
    updated_df = joined_df.join(
        content_updates_df, list(POSTING_KEY), "left"
    ).withColumn("state", state)
    return updated_df.filter("state IS DISTINCT FROM stored").select(
        *POSTING_KEY, "state.*"
    )
