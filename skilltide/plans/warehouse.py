"""The Bronze, Silver and Gold layers under one root folder, and the daily jobs that update them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from skilltide.concurrency import run_concurrently
from skilltide.feeds import FEEDS, Feed
from skilltide.operators.dedup import drop_null_keys
from skilltide.operators.normalize import POSTING_KEY, normalize, stack
from skilltide.plans.catalog import Namespace
from skilltide.plans.gold import Gold
from skilltide.plans.silver import Silver
from skilltide.rules import Rulebook
from skilltide.sources.bronze import BronzeTable
from skilltide.sources.landing import LandingZone
from skilltide.sources.scratch import materialize
from skilltide.sources.tables import VersionStore
from skilltide.streaming.ingest import ingest, next_ingest_time


class Warehouse:
    """Bronze, Silver and Gold layers, each in its own subfolder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.silver = Silver(spark, f"{self.folder}/silver")
        self.gold = Gold(spark, f"{self.folder}/gold")
        self._onboarded = VersionStore(spark, f"{self.folder}/feeds")
        self._catalog_prefixes = VersionStore(spark, f"{self.folder}/catalog/prefixes")

    @property
    def feeds(self) -> list[Feed]:
        """All built-in and onboarded feeds."""
        feed_configs = map(self._onboarded.note, self._onboarded.numbers())
        return [*FEEDS, *map(Feed.from_json, feed_configs)]

    def bronze(self, feed: Feed) -> BronzeTable:
        """Return the Bronze table for a feed."""
        return BronzeTable(self.spark, f"{self.folder}/bronze/{feed.name}", feed)

    def sightings(self) -> DataFrame:
        """Return the full history of every feed, normalized to the common schema."""
        return stack(self.bronze(feed).sightings() for feed in self.feeds)

    def stream_sightings(self) -> DataFrame:
        """Return the sightings of every feed as a stream, for jobs that run after each ingest."""
        return stack(self.bronze(feed).stream_sightings() for feed in self.feeds)

    def ingest(
        self, landing: LandingZone, feeds: Sequence[Feed] | None = None
    ) -> dict[str, int]:
        """Append new files to Bronze with a shared ingest timestamp and return table row counts."""
        tables = [self.bronze(feed) for feed in feeds or self.feeds]
        ingest_time = next_ingest_time(tables)
        tasks = [partial(ingest, landing, table, ingest_time) for table in tables]
        return {
            table.name: count
            for table, count in zip(tables, run_concurrently(self.spark, tasks))
        }

    def rebuild_silver(self, rules: Rulebook) -> dict[str, int]:
        """Rebuild Silver from all of Bronze and return the row counts of its three tables."""
        for feed in self.feeds:
            self.bronze(feed).repair()
        counts = self.silver.rebuild(self.sightings(), rules)
        self._note_silver_is_current(self.feeds)
        return counts

    def refresh(self, landing: LandingZone, rules: Rulebook) -> dict[str, int]:
        """Run the daily full refresh: ingest, rebuild Silver and Gold, and return nine row counts.

        Each stage runs only if the previous one succeeded, and reads its persisted output. Safe to
        retry after any failure: no file is ingested twice.
        """
        counts = self.ingest(landing)
        counts |= self.rebuild_silver(rules)
        counts |= self.gold.rebuild(self.silver)
        self.republish()
        return counts

    def update(self, landing: LandingZone, rules: Rulebook) -> dict[str, int]:
        """Process new files incrementally, producing the same tables as :meth:`refresh`.

        Returns the Bronze and Gold row counts. If the rules changed, existing postings are
        backfilled first. Falls back to a full refresh if Silver has not been fully built.
        """
        if not self.silver.is_built:
            return self.refresh(landing, rules)
        counts = self.ingest(landing)
        if rules != self.silver.rules:
            self.silver.backfill(rules)
        self._merge_new_batches(self.feeds)
        return counts | self.update_gold()

    def update_gold(self) -> dict[str, int]:
        """Propagate Silver changes to Gold and the catalog, and return the Gold row counts."""
        self.silver.finish()
        counts = self.gold.update(self.silver)
        self.republish()
        return counts

    def onboard(self, feed: Feed, landing: LandingZone) -> dict[str, int]:
        """Register a job board and process only its landed files through all layers.

        The field mapping is persisted, so all later jobs include the feed. Returns the row counts
        of its Bronze table and of Gold. A rerun ingests only new files.
        """
        feeds_by_name = {existing.name: existing for existing in self.feeds}
        if feeds_by_name.get(feed.name, feed) != feed:
            raise ValueError(
                f"the feed {feed.name} is already known with another mapping"
            )
        if feed.name not in feeds_by_name:
            self._onboarded.mark(len(feeds_by_name), feed.to_json())
        counts = self.ingest(landing, [feed])
        self._merge_new_batches([feed])
        return counts | self.update_gold()

    def withdraw(self, files: DataFrame) -> DataFrame:
        """Roll back the ingestion of ``files``, given as ``(source, _source_file)`` rows.

        Their rows move to each feed's quarantine, and Silver and Gold are recomputed without them.
        Returns the key and ``change`` of every posting in the files. After a failure, retry with
        the same files.
        """
        files = materialize(files.distinct(), "withdrawn-files")
        withdrawn = stack(
            normalize(
                self.bronze(feed).withdraw(files.filter(files.source == feed.name)),
                feed,
            )
            for feed in self.feeds
        )
        keys = materialize(
            drop_null_keys(withdrawn).select(*POSTING_KEY).distinct(), "affected"
        )
        changes = self.silver.restate(keys, self.sightings()).select(
            *POSTING_KEY, "change"
        )
        self.update_gold()
        return keys.join(changes, list(POSTING_KEY), "left").fillna(
            "unchanged", ["change"]
        )

    def publish(self, prefix: str = "") -> None:
        """Register all tables in the catalog, in one ``<prefix><layer>`` namespace per layer.

        Every later job that modifies the warehouse keeps these entries up to date.
        """
        latest = self._catalog_prefixes.latest()
        if latest is None or self._catalog_prefixes.note(latest) != prefix:
            self._catalog_prefixes.mark((latest or 0) + 1, prefix)
        self.republish()

    def republish(self) -> None:
        """Refresh the catalog entries if the warehouse has been published."""
        latest = self._catalog_prefixes.latest()
        if latest is None:
            return
        self.silver.finish()
        prefix = self._catalog_prefixes.note(latest)
        bronze, silver, gold = (
            Namespace(self.spark, prefix + layer, f"{self.folder}/catalog/{layer}")
            for layer in ("bronze", "silver", "gold")
        )
        tasks = [partial(bronze.enter_bronze, self.bronze(feed)) for feed in self.feeds]
        tasks += [partial(silver.enter, table) for table in self.silver.tables]
        tasks += [partial(gold.enter, table) for table in self.gold.tables]
        run_concurrently(self.spark, tasks)

    def tables(self) -> dict[tuple[str, str], DataFrame]:
        """Return the current contents of each table, keyed by ``(layer, name)``."""
        bronze_tables = [self.bronze(feed) for feed in self.feeds]
        return {
            **{("bronze", table.name): table.read() for table in bronze_tables},
            ("silver", "cleaned_postings"): self.silver.cleaned_postings(),
            ("silver", "posting_skills"): self.silver.posting_skills(),
            ("silver", "skill_dictionary"): self.silver.skill_dictionary(),
            **{("gold", table.name): table.read() for table in self.gold.tables},
        }

    def create_views(self) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for (_, name), df in self.tables().items():
            df.createOrReplaceTempView(name)

    def row_counts(self) -> DataFrame:
        """Return ``table_name, layer, row_count`` per table, plus ``count_total`` for Gold."""
        return stack(
            _row_count(*table_key, df) for table_key, df in self.tables().items()
        )

    def _merge_new_batches(self, feeds: Sequence[Feed]) -> None:
        last_merged = {feed: self._batches_in_silver(feed).latest() for feed in feeds}
        if pending := [
            feed for feed in feeds if self.bronze(feed).last_batch != last_merged[feed]
        ]:
            self.silver.merge(
                stack(self.bronze(f).sightings_after(last_merged[f]) for f in pending)
            )
            self._note_silver_is_current(pending)

    def _note_silver_is_current(self, feeds: Sequence[Feed]) -> None:
        # Progress is recorded after the write. Losing the marker is safe: the merge is idempotent.
        for feed in feeds:
            last_batch = self.bronze(feed).last_batch
            if last_batch is not None:
                self._batches_in_silver(feed).mark(last_batch)

    def _batches_in_silver(self, feed: Feed) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/silver/progress/{feed.name}")


def _row_count(layer: str, name: str, df: DataFrame) -> DataFrame:
    total = coalesce(F.sum(df.columns[-1]), lit(0)) if layer == "gold" else lit(None)
    return df.agg(
        lit(name).alias("table_name"),
        lit(layer).alias("layer"),
        F.count("*").alias("row_count"),
        total.cast("bigint").alias("count_total"),
    )
