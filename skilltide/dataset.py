"""Input datasets for queries, backed by a directory of Parquet tables or a warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skilltide.concurrency import run_concurrently
from skilltide.feeds import FEEDS, Feed
from skilltide.operators.dedup import (
    RECURRENCE_COLUMNS,
    content_columns_through,
    deduplicate,
)
from skilltide.operators.demand import attach_category, label_counts, label_sizes
from skilltide.operators.enrich import enrich, label, with_matching_text
from skilltide.operators.normalize import (
    CONTENT_COLUMNS,
    INGESTION_DATE,
    INGESTED_AT,
    POSTING_KEY,
    union_across_feeds,
    normalize,
)
from skilltide.plans.warehouse import Warehouse
from skilltide.rules import TAXONOMIES, Rulebook, SkillDictionary, load_taxonomies
from skilltide.sources.bronze import mapped_schema
from skilltide.sources.scratch import new_scratch_path
from skilltide.sources.tables import stream_parquet

_SKILL_RULES_SCHEMA = (
    "skill string, category string, skill_order int, terms array<string>, guarded_term string, "
    "not_after array<string>, not_before array<string>, needs_any array<string>"
)
SCHEMAS = {
    **{f"bronze_{feed.name}": mapped_schema(feed) for feed in FEEDS},
    "feed_responses": "pull_id bigint, source string, pulled_at timestamp, page int, body string",
    "landing_lines": (
        "source string, ingestion_date date, file_name string, line_no bigint, "
        "modified_at timestamp, arrived_at timestamp, line string"
    ),
    "posting_reviews": (
        "review_id bigint, source string, job_id string, reviewed_at timestamp, "
        "domain string, broad_field string"
    ),
    "skill_rules": _SKILL_RULES_SCHEMA,
    "skill_drafts": _SKILL_RULES_SCHEMA,
    "label_rules": (
        "rule_id bigint, taxonomy string, kind string, priority int, label string, term string"
    ),
}


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open the dataset in ``folder``, reusing materialized results if it is a built warehouse."""
    warehouse = Warehouse(spark, folder)
    return (
        WarehouseDataset(warehouse)
        if warehouse.silver.is_built
        else Dataset(spark, folder)
    )


class Dataset:
    """The tables in :data:`SCHEMAS`, each a Parquet file or directory ``<folder>/<name>.parquet``.

    Only the tables that a job reads need to exist. Postings are derived from Bronze on demand.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, repartitioning if it has fewer partitions than cores."""
        stream_df = stream_parquet(self.spark, self.path(name), SCHEMAS[name])
        cores = self.spark.sparkContext.defaultParallelism
        return (
            stream_df.repartition(cores)
            if self.table(name).rdd.getNumPartitions() < cores
            else stream_df
        )

    def bronze_path(self, feed: Feed) -> str:
        """Return the path of a feed's Bronze table."""
        return self.path(f"bronze_{feed.name}")

    def bronze(self, feed: Feed, *extra_fields: str) -> DataFrame:
        """Read a feed's Bronze table with its mapped fields, lineage and ``extra_fields``."""
        reader = self.spark.read.schema(mapped_schema(feed, *extra_fields))
        return reader.parquet(self.bronze_path(feed))

    @cached_property
    def skills(self) -> SkillDictionary:
        """The skill dictionary."""
        return SkillDictionary.from_table(self.table("skill_rules"))

    @cached_property
    def skill_drafts(self) -> SkillDictionary:
        """Proposed changes to the skill dictionary."""
        return SkillDictionary.from_table(self.table("skill_drafts"))

    @cached_property
    def rules(self) -> Rulebook:
        """The skill dictionary and both taxonomies."""
        skills, taxonomies = run_concurrently(
            self.spark,
            [lambda: self.skills, lambda: load_taxonomies(self.table("label_rules"))],
        )
        return Rulebook(skills, **taxonomies)

    def skill_categories(self) -> DataFrame:
        """Return ``(skill, category)`` for every rule in the skill dictionary."""
        return self.table("skill_rules").select("skill", "category")

    def sightings(self) -> DataFrame:
        """Return the Bronze rows of all feeds, normalized to the common schema."""
        return union_across_feeds(self.sightings_of)

    def sightings_of(self, feed: Feed, *extra_fields: str) -> DataFrame:
        """Return one feed's normalized Bronze rows, including the raw ``extra_fields``."""
        return normalize(
            self.bronze(feed, *extra_fields),
            feed,
            (INGESTION_DATE, INGESTED_AT, *extra_fields),
        )

    def postings(self, through: str = CONTENT_COLUMNS[-1]) -> DataFrame:
        """Return deduplicated postings with first-seen content up to the column ``through``."""
        return deduplicate(self.sightings(), through)

    def tagged_postings(self) -> DataFrame:
        """Return postings enriched with cleaned text and ``skills``."""
        return enrich(self.postings(), self.skills)

    def labelled_postings(self, *taxonomies: str) -> DataFrame:
        """Return tagged postings with a label column per given taxonomy (both by default)."""
        selected_taxonomies = [
            self.rules.taxonomy(name) for name in taxonomies or TAXONOMIES
        ]
        return enrich(self.postings(), self.rules.skills, selected_taxonomies)

    def labels(self, taxonomy: str) -> DataFrame:
        """Return postings with one label column and no skills, which needs less text matching."""
        labelled_df = label(
            self.postings(), self.rules.skills, self.rules.taxonomy(taxonomy)
        )
        return labelled_df.drop("decided_by")

    def label_counts(self, *taxonomies: str) -> DataFrame:
        """Return ``taxonomy, label, skill, n`` per given taxonomy; a null skill counts postings."""
        return label_counts(self.labelled_postings(*taxonomies))

    def categorized_counts(self, *taxonomies: str) -> DataFrame:
        """Return :meth:`label_counts` with each skill's ``category``."""
        counts_df = label_counts(self.labelled_postings(*taxonomies))
        return attach_category(counts_df, self.skills.to_table(self.spark))

    def label_sizes(self, taxonomy: str) -> DataFrame:
        """Return the posting count per label, i.e. the null-skill rows of :meth:`label_counts`."""
        return label_sizes(self.labels(taxonomy))


class WarehouseDataset(Dataset):
    """A warehouse-backed dataset that reads postings and rules from Silver and counts from Gold.

    Counts fall back to Silver only if Gold is stale. Tables that the warehouse does not manage,
    such as reviews, are read from its root directory.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.folder)
        self.warehouse = warehouse

    @cached_property
    def has_gold(self) -> bool:
        """Whether Gold is up to date with Silver."""
        return self.warehouse.gold.reflects(self.warehouse.silver)

    def bronze_path(self, feed: Feed) -> str:
        """Copy Bronze to a scratch path and return it, so trial runs cannot alter the warehouse."""
        path = new_scratch_path(self.spark, "bronze")
        self.warehouse.bronze(feed).read().write.parquet(path)
        return path

    def skill_categories(self) -> DataFrame:
        return self.warehouse.silver.skill_dictionary()

    def sightings(self) -> DataFrame:
        return self.warehouse.sightings()

    def bronze(self, feed: Feed, *extra_fields: str) -> DataFrame:
        return self.warehouse.bronze(feed).read_mapped(*extra_fields)

    @cached_property
    def skills(self) -> SkillDictionary:
        return self.rules.skills

    @cached_property
    def rules(self) -> Rulebook:
        return self.warehouse.silver.rules

    def postings(self, through: str = CONTENT_COLUMNS[-1]) -> DataFrame:
        silver_df = self.warehouse.silver.cleaned_postings()
        return silver_df.select(
            *POSTING_KEY, *content_columns_through(through), *RECURRENCE_COLUMNS
        )

    def tagged_postings(self) -> DataFrame:
        return self.labelled_postings().drop(*TAXONOMIES)

    def labelled_postings(self, *taxonomies: str) -> DataFrame:
        columns_to_drop = set(TAXONOMIES) - set(taxonomies or TAXONOMIES)
        return with_matching_text(self.warehouse.silver.postings_with_skills()).drop(
            *columns_to_drop
        )

    def labels(self, taxonomy: str) -> DataFrame:
        silver_df = self.warehouse.silver.cleaned_postings()
        return silver_df.select(
            *POSTING_KEY, *CONTENT_COLUMNS, *RECURRENCE_COLUMNS, taxonomy
        )

    def label_counts(self, *taxonomies: str) -> DataFrame:
        return self.categorized_counts(*taxonomies).drop("category")

    def categorized_counts(self, *taxonomies: str) -> DataFrame:
        if not self.has_gold:
            return super().categorized_counts(*taxonomies)
        gold_df = self.warehouse.gold.read().drop("gold_table")
        return gold_df.filter(col("taxonomy").isin(*(taxonomies or TAXONOMIES)))

    def label_sizes(self, taxonomy: str) -> DataFrame:
        if not self.has_gold:
            return super().label_sizes(taxonomy)
        return self.label_counts(taxonomy).filter("skill IS NULL")
