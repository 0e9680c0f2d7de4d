"""Jobs that build or update the warehouse layers and return results read back from storage.

When the input is a warehouse, build-only jobs read its existing layers. Jobs that modify layers
work on a copy, so no query mutates its input.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime, time, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    struct,
)

from skilltide.dataset import Dataset, WarehouseDataset, open_dataset
from skilltide.feeds import FEEDS, Feed
from skilltide.functions.columns import quoted
from skilltide.functions.dates import utc_day
from skilltide.operators.dedup import RECURRENCE_COLUMNS
from skilltide.operators.demand import LABEL_KEY, attach_labels, label_counts
from skilltide.operators.normalize import (
    INGESTED_AT,
    POSTING_KEY,
    union_across_feeds,
    stack,
)
from skilltide.plans.report import Report
from skilltide.plans.silver import POSTING_COLUMNS, WEEK, Silver
from skilltide.plans.warehouse import Warehouse
from skilltide.rules import TAXONOMIES
from skilltide.sources.bronze import CORRUPT_RECORD, SOURCE_FILE
from skilltide.sources.landing import LandingZone
from skilltide.sources.scratch import materialize, new_scratch_path
from skilltide.sources.tables import Table, replace_all

log = logging.getLogger(__name__)

INCREMENT_DAYS = 7
TRIALBOARD = Feed(name="trialboard", key="ref", title="headline")


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze, and return its postings.

    Also writes the skill facts and skill dictionary tables.
    """
    return (
        _get_or_build_silver(open_dataset(spark, data_dir))
        .cleaned_postings()
        .select(*POSTING_COLUMNS)
    )


def skill_dictionary(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite ``table`` with every dictionary skill and its category, even if never matched."""
    target_table = Table(
        spark, table or f"{new_scratch_path(spark, 'silver')}/skill_dictionary"
    )
    skill_categories = open_dataset(spark, data_dir).skill_categories()
    log.info("dictionary published: %s", replace_all({target_table: skill_categories}))
    return target_table.read()


def skills_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored Silver skill facts to the stored labels of their postings."""
    silver = _get_or_build_silver(open_dataset(spark, data_dir))
    return attach_labels(silver.posting_skills(), silver.cleaned_postings())


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four Gold tables from stored Silver, and return their union.

    ``n`` counts postings; ``skill`` and ``category`` are null for the two summary tables.
    """
    return (
        _get_or_build_warehouse(open_dataset(spark, data_dir))
        .gold.read()
        .drop("taxonomy")
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-run row counts for all nine tables, plus totals reconciling Gold with Silver."""
    return _get_or_build_warehouse(open_dataset(spark, data_dir)).row_counts()


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard chart data from stored Gold: the top ten skills per displayed label.

    All six domains appear in a fixed order, followed by the fields ordered by size. Bars are
    sorted in ascending order.
    """
    return Report.of(_get_or_build_warehouse(open_dataset(spark, data_dir))).panels()


def serve_stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the six dashboard results and the top five skills from stored tables.

    The reader needs only the warehouse path, not Bronze or the rules, and rebuilds nothing.
    """
    warehouse_path = data_dir
    if not Warehouse(spark, warehouse_path).silver.is_built:
        warehouse_path = _build_through_gold(Dataset(spark, data_dir)).folder
    return Report.of(Warehouse(spark, warehouse_path)).answers()


def daily_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the daily refresh in ``folder`` on the Bronze history and landed files; return Gold."""
    dataset = open_dataset(spark, data_dir)
    warehouse = _build_through_bronze(dataset, folder)
    warehouse.refresh(
        _restore_landing_zone(warehouse, dataset.table("landing_lines")), dataset.rules
    )
    return warehouse.gold.read().drop("taxonomy")


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a built warehouse from the newly landed files, and return Gold."""
    dataset = open_dataset(spark, data_dir)
    warehouse = _build_through_gold(dataset)
    warehouse.update(
        _restore_landing_zone(warehouse, dataset.table("landing_lines")), dataset.rules
    )
    return warehouse.gold.read().drop("taxonomy")


def feeds_to_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run saved responses through landing and all three layers; return dashboard chart data."""
    dataset = open_dataset(spark, data_dir)
    warehouse = _build_through_bronze(dataset, folder)
    landing = LandingZone(spark, f"{warehouse.folder}/landing")
    landing.land(dataset.table("feed_responses"))
    warehouse.refresh(landing, dataset.rules)
    return Report.of(warehouse).panels()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's ingests into Silver built from earlier data, and report the changes.

    Each posting is inserted, replaced by a late-arriving sighting with an earlier date, extended
    by a new date, or unchanged.
    """
    dataset = open_dataset(spark, data_dir)
    base, increment = _split_off_increment(dataset.sightings())
    silver = Warehouse(spark, new_scratch_path(spark, "warehouse")).silver
    silver.rebuild(base, dataset.rules)
    changes = silver.merge(increment).select(*POSTING_KEY, "change")
    merged = _summarize_postings(silver).join(changes, list(POSTING_KEY), "left")
    return merged.fillna("unchanged", ["change"])


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Gold from the last week's ingests, and return old and new counts.

    A posting whose content was replaced is retracted from its previous label and skill counts.
    """
    dataset = open_dataset(spark, data_dir)
    base, increment = _split_off_increment(dataset.sightings())
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.silver.rebuild(base, dataset.rules)
    warehouse.gold.rebuild(warehouse.silver)
    old_counts = materialize(
        warehouse.gold.read().withColumnRenamed("n", "old_n"), "gold"
    )
    warehouse.silver.merge(increment)
    warehouse.gold.update(warehouse.silver)
    all_counts = old_counts.unionByName(
        warehouse.gold.read(), allowMissingColumns=True
    ).fillna(0)
    return all_counts.groupBy("gold_table", "label", "skill").agg(
        F.sum("old_n").alias("old_n"), F.sum("n").alias("n")
    )


def skill_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver using the draft skill rules, and return the facts added and removed."""
    dataset = open_dataset(spark, data_dir)
    silver = _build_through_silver(dataset).silver
    changes = silver.backfill(
        dataset.rules.revised_by(dataset.skill_drafts)
    ).selectExpr(
        *POSTING_KEY,
        """stack(2, 'added', array_except(after.skills, before.skills),
                    'removed', array_except(before.skills, after.skills)) AS (action, skills)""",
    )
    facts = changes.select(*POSTING_KEY, explode("skills").alias("skill"), "action")
    return attach_labels(facts, silver.cleaned_postings())


def publish_catalog(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """Register all nine tables, run a daily update, and profile them from a new session.

    The catalog namespaces are ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold``. If no
    prefix is given, a unique one is generated to isolate the run.
    """
    dataset = open_dataset(spark, data_dir)
    prefix = f"run_{uuid4().hex}_" if prefix is None else prefix
    warehouse = _build_through_gold(dataset)
    warehouse.publish(prefix)
    warehouse.update(
        _restore_landing_zone(warehouse, dataset.table("landing_lines")), dataset.rules
    )
    tables_by_layer = {
        "bronze": [f"{feed.name}_postings" for feed in warehouse.feeds],
        "silver": [table.name for table in warehouse.silver.tables],
        "gold": [table.name for table in warehouse.gold.tables],
    }
    reader_session = spark.newSession()
    return stack(
        _profile_columns(
            reader_session.table(f"{prefix}{layer}.{table_name}"), layer, table_name
        )
        for layer in tables_by_layer
        for table_name in tables_by_layer[layer]
    )


def onboard_feed(
    spark: SparkSession, data_dir: str, feed: Feed = TRIALBOARD
) -> DataFrame:
    """Add a job board to a built warehouse using only its field mapping, and return Gold.

    ``feed_n`` is the new feed's contribution to each count.
    """
    dataset = open_dataset(spark, data_dir)
    is_new_feed = col("source") == feed.name
    warehouse = _build_through_gold(dataset)
    warehouse.onboard(
        feed, _restore_landing_zone(warehouse, dataset.table("landing_lines"))
    )
    feed_counts = label_counts(
        warehouse.silver.findings().filter(is_new_feed)
    ).withColumnRenamed("n", "feed_n")
    gold = warehouse.gold.read()
    join_condition = [
        gold[name].eqNullSafe(feed_counts[name]) for name in (*LABEL_KEY, "skill")
    ]
    columns = (gold[name] for name in gold.drop("taxonomy").columns)
    return (
        gold.join(feed_counts, join_condition, "left")
        .select(*columns, "feed_n")
        .fillna(0, ["feed_n"])
    )


def withdraw_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back every file that contains a corrupt record, and report the effect on its postings.

    Each posting is deleted, replaced by a later sighting, shortened by a day or more, or unchanged.
    """
    dataset = open_dataset(spark, data_dir)
    warehouse = _build_through_gold(dataset)

    def find_corrupt_files(feed: Feed) -> DataFrame:
        corrupt_records = dataset.bronze(feed).filter(isnotnull(CORRUPT_RECORD))
        return corrupt_records.select(lit(feed.name).alias("source"), SOURCE_FILE)

    changes = warehouse.withdraw(union_across_feeds(find_corrupt_files))
    return changes.join(
        _summarize_postings(warehouse.silver), list(POSTING_KEY), "left"
    )


def _summarize_postings(silver: Silver) -> DataFrame:
    """Return each stored posting's title, recurrence, labels and skill facts (as ``skills``)."""
    skills = (
        silver.posting_skills()
        .groupBy(*POSTING_KEY)
        .agg(collect_list("skill").alias("skills"))
    )
    postings = silver.cleaned_postings().join(skills, list(POSTING_KEY), "left")
    skills_expr = "coalesce(sort_array(skills), array()) AS skills"
    return postings.selectExpr(
        *POSTING_KEY, "title", *RECURRENCE_COLUMNS, *TAXONOMIES, skills_expr
    )


def _profile_columns(df: DataFrame, layer: str, table_name: str) -> DataFrame:
    columns = [column for column in df.columns if (layer, column) != ("silver", WEEK)]
    column_stats = (
        struct(lit(column), count("*"), count(quoted(column))) for column in columns
    )
    stats_schema = (
        "array<struct<column_name string, row_count bigint, filled_rows bigint>>"
    )
    summary = df.agg(array(*column_stats).cast(stats_schema).alias("columns"))
    return summary.selectExpr(
        f"'{layer}' AS layer", f"'{table_name}' AS table_name", "inline(columns)"
    )


def _restore_landing_zone(warehouse: Warehouse, archive: DataFrame) -> LandingZone:
    landing = LandingZone(warehouse.spark, f"{warehouse.folder}/landing")
    landing.restore(archive)
    return landing


def _get_or_build_silver(dataset: Dataset) -> Silver:
    is_stored = isinstance(dataset, WarehouseDataset)
    return (dataset.warehouse if is_stored else _build_through_silver(dataset)).silver


def _get_or_build_warehouse(dataset: Dataset) -> Warehouse:
    is_stored = isinstance(dataset, WarehouseDataset) and dataset.has_gold
    return dataset.warehouse if is_stored else _build_through_gold(dataset)


def _build_through_bronze(dataset: Dataset, folder: str | None = None) -> Warehouse:
    warehouse = Warehouse(
        dataset.spark, folder or new_scratch_path(dataset.spark, "warehouse")
    )
    for feed in FEEDS:
        warehouse.bronze(feed).adopt(dataset.bronze_path(feed))
    return warehouse


def _build_through_silver(dataset: Dataset) -> Warehouse:
    warehouse = _build_through_bronze(dataset)
    warehouse.rebuild_silver(dataset.rules)
    return warehouse


def _build_through_gold(dataset: Dataset) -> Warehouse:
    warehouse = _build_through_silver(dataset)
    warehouse.gold.rebuild(warehouse.silver)
    return warehouse


def _split_off_increment(sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sightings into earlier history and the last ``INCREMENT_DAYS`` UTC ingestion days."""
    ingested_at = col(INGESTED_AT)
    latest_date = sightings.agg(utc_day(F.max(ingested_at))).first()[0]
    if latest_date is None:
        return sightings, sightings
    cutoff = datetime.combine(
        latest_date - timedelta(days=INCREMENT_DAYS - 1), time(), UTC
    )
    return sightings.filter(ingested_at < cutoff), sightings.filter(
        ingested_at >= cutoff
    )
