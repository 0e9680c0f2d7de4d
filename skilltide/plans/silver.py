"""Silver layer: one cleaned and labelled row per posting, skill facts, and the skill dictionary.

The tables are plain Parquet, partitioned by the week in which a posting was first seen. The layer
can be rebuilt from all of Bronze, or updated incrementally by merging new sightings, restating
postings or backfilling new rules. Each operation creates a numbered revision, and incremental
updates rewrite only the partitions that contain changed postings.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    now,
    size,
    sort_array,
    struct,
    when,
)

from skilltide.concurrency import run_concurrently
from skilltide.functions.columns import collection_literal
from skilltide.functions.dates import week_start
from skilltide.operators.dedup import (
    RECURRENCE_COLUMNS,
    aggregate_sightings,
    get_sighting_content,
    posting_columns,
    get_sighting_time,
)
from skilltide.operators.demand import skill_facts
from skilltide.operators.enrich import enrich
from skilltide.operators.joins import build_key_filter
from skilltide.operators.normalize import CONTENT_COLUMNS, INGESTION_DATE, POSTING_KEY
from skilltide.rules import TAXONOMIES, Rulebook
from skilltide.sources.scratch import cached, staged
from skilltide.sources.tables import Table, VersionStore, replace_all

log = logging.getLogger(__name__)

PROCESSED_AT = "_silver_processed_at"
WEEK = "first_seen_week"
POSTING_COLUMNS = (
    *POSTING_KEY,
    *CONTENT_COLUMNS,
    "description_clean",
    *RECURRENCE_COLUMNS,
    *TAXONOMIES,
)

_POSTINGS, _FACTS, _LEDGER = _WEEKLY = "cleaned_postings", "posting_skills", "ledger"
_ENRICHMENT_COLUMNS = (*TAXONOMIES, "skills")
_LEDGER_COLUMNS = (*POSTING_KEY, "since", "days", *_ENRICHMENT_COLUMNS, WEEK)
_NEW_TEXT_CHANGE_TYPES = ("inserted", "replaced")


class Silver:
    """The Silver tables under one base path.

    Besides the three published tables, it maintains a ledger: a narrow state table of each
    posting's sighting dates, skills and labels, which lets a merge detect changes without
    scanning text.

    A revision first stages its partitions under ``pending``, then commits by writing its change
    log and rules, and only then overwrites those partitions in the tables. An interrupted revision
    is therefore either invisible, or fully readable through this class and published by the next
    job.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self._tables = {
            name: Table(spark, f"{base_path}/{name}", WEEK) for name in _WEEKLY
        }
        self._pending = {
            name: Table(spark, f"{base_path}/pending/{name}", WEEK) for name in _WEEKLY
        }
        self._dictionary = Table(spark, f"{base_path}/skill_dictionary")
        self._changes = VersionStore(spark, f"{base_path}/changes")
        self._published = VersionStore(spark, f"{base_path}/published")
        self._rebuilds_begun = VersionStore(spark, f"{base_path}/rebuilds")

    @property
    def revision(self) -> int:
        """The latest committed revision number, or 0 if there is none."""
        return self._changes.latest() or 0

    @property
    def is_built(self) -> bool:
        """Whether at least one rebuild has started and the most recent one has completed."""
        last_rebuild = self._rebuilds_begun.latest()
        return last_rebuild is not None and last_rebuild <= self.revision

    @property
    def rules(self) -> Rulebook:
        """The rules used by the latest revision."""
        return Rulebook.from_json(self._changes.note(self.revision))

    @property
    def tables(self) -> list[Table]:
        """The three published tables."""
        return [self._tables[_POSTINGS], self._tables[_FACTS], self._dictionary]

    def cleaned_postings(self) -> DataFrame:
        """Return one row per posting: first-seen content, clean description, recurrence and labels."""
        return self._read(_POSTINGS).drop(WEEK)

    def posting_skills(self) -> DataFrame:
        """Return one row per posting and matched skill."""
        return self._read(_FACTS).drop(WEEK)

    def skill_dictionary(self) -> DataFrame:
        """Return each tracked skill with its category."""
        if self._is_pending():
            return self.rules.skills.to_table(self.spark)
        return self._dictionary.read()

    def findings(self) -> DataFrame:
        """Return each posting's key, labels and ``skills``, without its text."""
        return self._read(_LEDGER).select(*POSTING_KEY, *_ENRICHMENT_COLUMNS)

    def postings_with_skills(self) -> DataFrame:
        """Return the postings with their ``skills`` array, in the schema that the reports expect."""
        ordered_skills = array_intersect(
            collection_literal(self.rules.skills.names, "array<string>"), "skills"
        )
        postings_df = self.cleaned_postings().join(
            self.findings().drop(*TAXONOMIES), list(POSTING_KEY)
        )
        return postings_df.select(*POSTING_COLUMNS, ordered_skills.alias("skills"))

    def changes_since(self, revision: int) -> DataFrame | None:
        """Return the per-posting change log after ``revision``: ``change``, ``before`` and ``after``.

        Returns ``None`` if there are no later revisions, or if one of them was a rebuild.
        """
        later_revisions = self._changes.numbers(after=revision)
        if not later_revisions or not all(
            self._changes.schema(rev).fields for rev in later_revisions
        ):
            return None
        return self._changes.read(*later_revisions)

    def rebuild(self, sightings_df: DataFrame, rules: Rulebook) -> dict[str, int]:
        """Recompute the tables from the full sighting history and return their row counts."""
        next_revision = self.revision + 1
        deduplicated_df = _flatten_postings(
            aggregate_sightings(sightings_df).withColumn(
                "since", get_sighting_time("earliest")
            )
        )
        postings_df = enrich(
            _rebalance_by_week(deduplicated_df), rules.skills, rules.taxonomies
        )
        with cached(postings_df.drop("matching_text")) as enriched_df:
            self._rebuilds_begun.mark(next_revision)
            row_counts = replace_all(
                {self._tables[_POSTINGS]: _with_processed_at(enriched_df)}
            )
            row_counts |= replace_all(
                {
                    self._tables[_FACTS]: skill_facts(
                        enriched_df, keep=(*POSTING_KEY, WEEK)
                    ),
                    self._dictionary: rules.skills.to_table(self.spark),
                    self._tables[_LEDGER]: enriched_df.select(*_LEDGER_COLUMNS),
                }
            )
        self._changes.mark(next_revision, note=rules.to_json())
        del row_counts[_LEDGER]
        log.info("silver rebuilt: %s", row_counts)
        return row_counts

    def merge(self, sightings_df: DataFrame) -> DataFrame:
        """Upsert sightings, with the same result as a full rebuild, and return the changes.

        Handles late-arriving and previously merged sightings. Only inserted and replaced content
        is tagged, and stored text is read only from the affected postings' partitions.
        """
        self.finish()
        with staged(aggregate_sightings(sightings_df), "increment") as incoming_df:
            with staged(self._stored_state(incoming_df), "stored-state") as state_df:
                conflicts_df = state_df.filter("arrived_since <= stored_since")
                return self._apply(
                    _merge_state(self._paired(incoming_df, state_df, conflicts_df))
                )

    def restate(self, keys_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Recompute the given postings as a rebuild from ``history_df`` would, and return the changes.

        ``keys_df`` must be a materialized table with one row per posting. Postings with no
        sightings are deleted.
        """
        self.finish()
        recomputed_df = keys_df.join(
            aggregate_sightings(build_key_filter(keys_df, POSTING_KEY)(history_df)),
            list(POSTING_KEY),
            "left",
        )
        with staged(recomputed_df, "restated") as incoming_df:
            with staged(self._stored_state(incoming_df), "stored-state") as state_df:
                return self._apply(
                    _recompute_state(self._paired(incoming_df, state_df, state_df))
                )

    def backfill(self, rules: Rulebook) -> DataFrame:
        """Apply new rules to every stored posting without reading Bronze, and return the changes.

        Text is tagged map-side; only keys, labels and skills are shuffled to detect changes.
        """
        self.finish()
        postings_df = enrich(self.cleaned_postings(), rules.skills, rules.taxonomies)
        state_df = self._read(_LEDGER).withColumns(
            {"before": _enrichment_struct(), "stored_week": col(WEEK)}
        )
        joined_df = postings_df.select(*POSTING_KEY, *_ENRICHMENT_COLUMNS).join(
            state_df.drop(*_ENRICHMENT_COLUMNS), list(POSTING_KEY)
        )
        retagged_df = joined_df.filter(_enrichment_struct() != col("before"))
        with staged(
            retagged_df.withColumn("change", lit("retagged")), "backfill"
        ) as changed_df:
            return self._commit(changed_df, self._read(_POSTINGS).limit(0), rules)

    def finish(self) -> None:
        """Publish the latest revision's pending partitions to the tables, if not already done."""
        if not self.is_built:
            raise RuntimeError("Silver cannot be amended before a rebuild has finished")
        if not self._is_pending():
            return
        weeks = self._pending_weeks()
        writes = [
            partial(
                self._tables[name].replace_partitions, self._pending[name].read(), weeks
            )
            for name in _WEEKLY
        ]
        writes.append(partial(self._dictionary.replace, self.skill_dictionary()))
        run_concurrently(self.spark, writes)
        self._published.mark(self.revision)

    def _is_pending(self) -> bool:
        applied_revisions = (
            store.latest() or 0 for store in (self._published, self._rebuilds_begun)
        )
        return self.revision > max(applied_revisions)

    def _pending_weeks(self) -> list[date]:
        return _collect_distinct_weeks(
            self._changes.read(self.revision), explode("weeks")
        )

    def _read(self, name: str) -> DataFrame:
        df = self._tables[name].read()
        if not self._is_pending():
            return df
        unaffected_df = df.filter(~col(WEEK).isin(self._pending_weeks()))
        return unaffected_df.unionByName(self._pending[name].read())

    def _stored_state(self, incoming_df: DataFrame) -> DataFrame:
        """Look up the ledger state of the incoming postings that already exist."""
        state_df = build_key_filter(incoming_df, POSTING_KEY)(
            self._read(_LEDGER)
        ).select(
            *POSTING_KEY,
            *(col(name).alias(f"stored_{name}") for name in ("since", "days")),
            col(WEEK).alias("stored_week"),
            _enrichment_struct().alias("before"),
        )
        return state_df.join(
            incoming_df.select(
                *POSTING_KEY, get_sighting_time("earliest").alias("arrived_since")
            ),
            [*POSTING_KEY],
        )

    def _paired(
        self, incoming_df: DataFrame, state_df: DataFrame, conflicts_df: DataFrame
    ) -> DataFrame:
        """Join incoming postings to their stored state, plus stored content for potential conflicts."""
        partition_filter = col(WEEK).isin(
            _collect_distinct_weeks(conflicts_df, col("stored_week"))
        )
        stored_df = build_key_filter(conflicts_df, POSTING_KEY)(
            self._read(_POSTINGS).filter(partition_filter)
        )
        content_df = stored_df.select(
            *POSTING_KEY, struct(*CONTENT_COLUMNS).alias("stored_content")
        )
        return incoming_df.join(state_df, list(POSTING_KEY), "left").join(
            content_df, list(POSTING_KEY), "left"
        )

    def _apply(self, classified_df: DataFrame) -> DataFrame:
        rules = self.rules
        with staged(
            _enrich_changed_postings(classified_df.filter("change IS NOT NULL"), rules),
            "changed",
        ) as changed_df:
            return self._commit(
                changed_df,
                _with_processed_at(changed_df.filter(_has_new_text())),
                rules,
            )

    def _commit(
        self, changed_df: DataFrame, new_content_df: DataFrame, rules: Rulebook
    ) -> DataFrame:
        """Commit the changed postings as a new revision.

        ``new_content_df`` holds the full rows of inserted and replaced postings.
        """
        affected_weeks = array_distinct(
            array_compact(array("stored_week", WEEK))
        ).alias("weeks")
        partition_filter = col(WEEK).isin(
            _collect_distinct_weeks(changed_df.select(affected_weeks), explode("weeks"))
        )
        is_not_deleted = col("change") != "deleted"

        unchanged_df = (
            self._read(_LEDGER)
            .filter(partition_filter)
            .join(changed_df, list(POSTING_KEY), "left_anti")
        )
        ledger_df = _rebalance_by_week(
            unchanged_df.unionByName(
                changed_df.filter(is_not_deleted).select(*_LEDGER_COLUMNS)
            )
        )
        postings_df = _update_stored_postings(
            self._read(_POSTINGS).filter(partition_filter), changed_df
        ).unionByName(new_content_df)

        def write_ledger_and_facts() -> None:
            stored_df = self._pending[_LEDGER].replace(ledger_df)
            self._pending[_FACTS].replace(
                skill_facts(stored_df, keep=(*POSTING_KEY, WEEK))
            )

        write_postings = partial(
            self._pending[_POSTINGS].replace, _rebalance_by_week(postings_df)
        )
        run_concurrently(self.spark, [write_postings, write_ledger_and_facts])
        after = when(is_not_deleted, _enrichment_struct()).alias("after")
        change_log_df = changed_df.select(
            *POSTING_KEY, "change", "before", after, affected_weeks
        )
        change_log_df = self._changes.write(
            self.revision + 1, change_log_df, note=rules.to_json()
        )
        self.finish()
        return change_log_df


def _collect_distinct_weeks(df: DataFrame, week: Column) -> list[date]:
    """Collect the sorted distinct weeks to the driver. The date range bounds the result size."""
    return sorted(row[0] for row in df.select(week).distinct().collect())


def _rebalance_by_week(df: DataFrame) -> DataFrame:
    """Rebalance by week to avoid small files. Spark splits skewed partitions."""
    return df.hint("rebalance", WEEK)


def _with_processed_at(postings_df: DataFrame) -> DataFrame:
    return postings_df.select(*POSTING_COLUMNS, now().alias(PROCESSED_AT), WEEK)


def _enrichment_struct() -> Column:
    return struct(*TAXONOMIES, sort_array("skills").alias("skills"))


def _has_new_text() -> Column:
    return col("change").isin(*_NEW_TEXT_CHANGE_TYPES)


def _flatten_postings(aggregated_df: DataFrame, *extra_cols: str) -> DataFrame:
    week = week_start(col(f"since.{INGESTION_DATE}")).alias(WEEK)
    return aggregated_df.select(
        *POSTING_KEY, *posting_columns(), "since", "days", week, *extra_cols
    )


def _merge_state(joined_df: DataFrame) -> DataFrame:
    """Merge incoming sightings into each posting's stored state and classify the ``change``."""
    since = get_sighting_time("earliest")
    content = get_sighting_content("earliest")
    stored_since = col("stored_since")
    stored_content = col("stored_content")
    is_earlier = (since < stored_since) | (
        (since == stored_since) & (content < stored_content)
    )
    days = coalesce(array_union("stored_days", "days"), "days")
    change_type = (
        when(stored_since.isNull(), "inserted")
        .when(is_earlier & (content != stored_content), "replaced")
        .when(size(days) != size("stored_days"), "extended")
        # Same content, ingested earlier on the same day: only the ledger needs updating.
        .when(is_earlier, "unchanged")
    )
    state = {"change": change_type, "days": days, "since": least(since, stored_since)}
    return joined_df.withColumns(state)


def _recompute_state(joined_df: DataFrame) -> DataFrame:
    """Derive each posting's state and ``change``, treating incoming sightings as its full history."""
    since = get_sighting_time("earliest")
    is_stored = isnotnull("stored_since")
    days_changed = sort_array("days") != sort_array("stored_days")
    change_type = (
        when(isnull("earliest"), when(is_stored, "deleted"))
        .when(~is_stored, "inserted")
        .when(get_sighting_content("earliest") != col("stored_content"), "replaced")
        .when(size("days") < size("stored_days"), "shortened")
        .when(days_changed, "extended")
        .when(since != col("stored_since"), "unchanged")
    )
    return joined_df.withColumns({"change": change_type, "since": since})


def _enrich_changed_postings(changed_df: DataFrame, rules: Rulebook) -> DataFrame:
    """Enrich postings with new text. The rest keep their labels and skills, with content set to null."""
    masked_df = changed_df.withColumn(
        "earliest", when(_has_new_text(), col("earliest"))
    )
    flattened_df = _flatten_postings(masked_df, "change", "before", "stored_week")
    enrichment_exprs = {
        name: when(_has_new_text(), col(name)).otherwise(col(f"before.{name}"))
        for name in _ENRICHMENT_COLUMNS
    }
    return (
        enrich(flattened_df, rules.skills, rules.taxonomies)
        .withColumns(enrichment_exprs)
        .drop("matching_text")
    )


def _update_stored_postings(stored_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Return the stored postings whose text is unchanged, with updated recurrence and labels."""
    new_values = struct(
        *posting_columns(content=()), *TAXONOMIES, now().alias(PROCESSED_AT), WEEK
    )
    joined_df = stored_df.join(
        changed_df.select(*POSTING_KEY, "change", new_values.alias("new")),
        list(POSTING_KEY),
        "left",
    )
    retained_df = joined_df.filter(
        isnull("change") | ~col("change").isin(*_NEW_TEXT_CHANGE_TYPES, "deleted")
    )
    updates = {
        name: coalesce(f"new.{name}", name)
        for name in joined_df.select("new.*").columns
    }
    return retained_df.withColumns(updates).select(*stored_df.columns)
