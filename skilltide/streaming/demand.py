"""Skill demand per domain, updated incrementally from a stream of sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from skilltide.operators.demand import COUNTS_SCHEMA, apply_changes, attach_category
from skilltide.operators.enrich import enrich
from skilltide.operators.joins import build_key_filter
from skilltide.operators.normalize import POSTING_KEY
from skilltide.plans.gold import demand_table
from skilltide.rules import DOMAIN, Rulebook
from skilltide.sources.constants import or_empty_df
from skilltide.sources.tables import KeyedTable, VersionStore
from skilltide.streaming.first_sightings import FirstSightingStore
from skilltide.streaming.runner import run_available_now

_COUNTED_POSTINGS_SCHEMA = (
    "source string, job_id string, after struct<domain: string, skills: array<string>>"
)


class DemandTracker:
    """Counts each posting once, under the domain and skills of its earliest sighting so far.

    Only new and replaced content is enriched. A narrow state table stores the domain and skills
    counted for each posting, so that when a late-arriving sighting replaces its content, the old
    contribution is retracted before the new one is added.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rulebook):
        self.spark = spark
        self.rules = rules
        self._checkpoint = f"{path}/checkpoint"
        self._postings = FirstSightingStore(spark, path, count_days=False)
        self._counted = KeyedTable(spark, f"{path}/counted", POSTING_KEY)
        self._counts = VersionStore(spark, f"{path}/counts")

    def catch_up(self, sightings_df: DataFrame) -> None:
        """Process all new sightings in the stream, publishing counts after each micro-batch."""
        last_batch_id = self._counts.latest()
        if (
            last_batch_id is not None
            and self._counts.note(last_batch_id) != self.rules.to_json()
        ):
            raise ValueError(
                "these counts follow other rules; track new rules in a new folder"
            )
        run_available_now(sightings_df, self._checkpoint, self._store)

    def read(self) -> DataFrame:
        """Read the latest published counts as ``domain, skill, category, mention_count``."""
        counts_df = or_empty_df(self.spark, self._counts.read_latest(), COUNTS_SCHEMA)
        return demand_table(
            attach_category(counts_df, self.rules.skills.to_table(self.spark)), DOMAIN
        )

    def _store(self, sightings_df: DataFrame, batch_id: int) -> None:
        contents_df = self._postings.advance(sightings_df, batch_id)
        enriched_df = enrich(contents_df, self.rules.skills, [self.rules.domain])
        replaced_key_filter = build_key_filter(
            contents_df.filter("replaced"), POSTING_KEY
        )
        state_df = self._counted.read_if_written(batch_id - 1, only=replaced_key_filter)
        before_df = or_empty_df(
            self.spark, state_df, _COUNTED_POSTINGS_SCHEMA
        ).selectExpr(*POSTING_KEY, "after AS before")
        after_df = enriched_df.select(
            *POSTING_KEY, struct(DOMAIN, "skills").alias("after")
        )
        changes_df = after_df.join(before_df, list(POSTING_KEY), "left")
        changes_df = self._counted.amend(batch_id, changes_df)
        counts_df = apply_changes(self._counts.read_latest(batch_id - 1), changes_df)
        self._counts.write(batch_id, counts_df, note=self.rules.to_json())
