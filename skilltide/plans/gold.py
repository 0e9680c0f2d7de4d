"""Gold layer: posting counts and skill demand per label, by domain and by broad field."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull

from skilltide.operators.demand import (
    LABEL_KEY,
    apply_changes,
    attach_category,
    attach_labels,
    unpivot_labels,
)
from skilltide.operators.normalize import stack
from skilltide.plans.silver import Silver
from skilltide.rules import TAXONOMIES
from skilltide.sources.tables import Table, VersionStore, replace_all

log = logging.getLogger(__name__)


def summary_table(counts_df: DataFrame, taxonomy: str) -> DataFrame:
    """Select ``(<taxonomy>, posting_count)`` from counts per taxonomy, label and skill."""
    summary_df = counts_df.filter((col("taxonomy") == taxonomy) & isnull("skill"))
    return summary_df.selectExpr(f"label AS {taxonomy}", "n AS posting_count")


def demand_table(counts_df: DataFrame, taxonomy: str) -> DataFrame:
    """Select ``(<taxonomy>, skill, category, mention_count)`` from categorized counts."""
    demand_df = counts_df.filter((col("taxonomy") == taxonomy) & isnotnull("skill"))
    return demand_df.selectExpr(
        f"label AS {taxonomy}", "skill", "category", "n AS mention_count"
    )


class Gold:
    """The four Gold tables under one base path.

    They are published from one small table of counts, versioned by the Silver revision it
    reflects. That version tells an update which changes remain to be applied, so updates are
    idempotent.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self._summaries = {
            name: Table(spark, f"{base_path}/{name}_summary") for name in TAXONOMIES
        }
        self._demand = {
            name: Table(spark, f"{base_path}/skill_demand_by_{name}")
            for name in TAXONOMIES
        }
        self._counts = VersionStore(spark, f"{base_path}/counts")
        self._published = VersionStore(spark, f"{base_path}/published")

    @property
    def tables(self) -> list[Table]:
        """The four published tables, each with its count as the last column."""
        return [*self._summaries.values(), *self._demand.values()]

    def reflects(self, silver: Silver) -> bool:
        """Check whether all tables were fully published from the current Silver revision."""
        return self._published.latest() == silver.revision and all(
            t.exists for t in self.tables
        )

    def read(self) -> DataFrame:
        """Union the stored tables as ``gold_table, taxonomy, label, skill, category, n``."""
        null_skill_exprs = (
            "CAST(NULL AS string) AS skill",
            "CAST(NULL AS string) AS category",
        )
        projections = (
            (self._summaries, (*null_skill_exprs, "posting_count AS n")),
            (self._demand, ("skill", "category", "mention_count AS n")),
        )
        return stack(
            table.read().selectExpr(
                f"'{table.name}' AS gold_table",
                f"'{name}' AS taxonomy",
                f"{name} AS label",
                *exprs,
            )
            for tables, exprs in projections
            for name, table in tables.items()
        )

    def rebuild(self, silver: Silver) -> dict[str, int]:
        """Recompute the tables from all of Silver and return their row counts."""
        postings_df = silver.cleaned_postings()
        facts_df = attach_labels(silver.posting_skills(), postings_df).select(
            *TAXONOMIES, "skill"
        )
        combined_df = facts_df.unionByName(
            postings_df.select(*TAXONOMIES), allowMissingColumns=True
        )
        counts_df = (
            unpivot_labels(combined_df)
            .groupBy(*LABEL_KEY, "skill")
            .agg(count("*").alias("n"))
        )
        return self._publish(self._keep(counts_df, silver))

    def update(self, silver: Silver) -> dict[str, int]:
        """Apply Silver's changes incrementally; rebuild on the first run or after a Silver rebuild."""
        last_revision = self._counts.latest()
        if last_revision == silver.revision:
            # No new changes, but the previous run may have been interrupted while publishing.
            return self._publish(self._counts.read(last_revision))
        changes_df = (
            None if last_revision is None else silver.changes_since(last_revision)
        )
        if changes_df is None:
            return self.rebuild(silver)
        return self._publish(
            self._keep(
                apply_changes(self._counts.read(last_revision), changes_df), silver
            )
        )

    def _keep(self, counts_df: DataFrame, silver: Silver) -> DataFrame:
        categorized_df = attach_category(counts_df, silver.skill_dictionary())
        return self._counts.write(silver.revision, categorized_df)

    def _publish(self, counts_df: DataFrame) -> dict[str, int]:
        dfs_by_table = {
            table: summary_table(counts_df, name)
            for name, table in self._summaries.items()
        }
        dfs_by_table |= {
            table: demand_table(counts_df, name) for name, table in self._demand.items()
        }
        row_counts = replace_all(dfs_by_table)
        self._published.mark(self._counts.latest())
        log.info("gold published: %s", row_counts)
        return row_counts
