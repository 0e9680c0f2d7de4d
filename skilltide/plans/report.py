"""Final stage of the daily pipeline: export dashboard data as files that a static page can load."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skilltide.analytics import dashboard
from skilltide.plans.warehouse import Warehouse
from skilltide.rules import DOMAIN

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Dashboard data for a warehouse, with its UTC generation time at minute precision."""

    warehouse: Warehouse
    generated_at: str

    @classmethod
    def of(cls, warehouse: Warehouse, now: datetime | None = None) -> Report:
        """Create a report timestamped with ``now``, which defaults to the current time."""
        timestamp = f"{(now or datetime.now(UTC)).astimezone(UTC):%Y-%m-%d %H:%M} UTC"
        log.info("dashboard data as of %s", timestamp)
        return cls(warehouse, timestamp)

    def panels(self) -> DataFrame:
        """Return chart data for each displayed label, from the four stored Gold tables."""
        return dashboard.panels(self.warehouse.gold.read())

    def headline(self) -> DataFrame:
        """Return the single row of totals shown above the charts."""
        skill_count = self.warehouse.silver.skill_dictionary().count()
        return dashboard.headline(self.warehouse.gold.read(), skill_count)

    def answers(self) -> DataFrame:
        """Union the results of all dashboard queries as ``result_set, label, skill, n``.

        Labels and skills come only from the four Gold tables; Silver supplies two row counts.
        """
        gold_df = self.warehouse.gold.read()
        silver = self.warehouse.silver
        top_five_df = dashboard.top_skills(gold_df.filter(col("taxonomy") == DOMAIN), 5)
        result_sets = [
            dashboard.filter_displayed_labels(gold_df).selectExpr(
                "gold_table AS result_set", "label", "skill", "n"
            ),
            top_five_df.selectExpr("'top_five'", "label", "skill", "mention_count"),
            silver.cleaned_postings().selectExpr(
                "'total_postings'", "NULL", "NULL", "count(*)"
            ),
            silver.skill_dictionary().selectExpr(
                "'skill_count'", "NULL", "NULL", "count(*)"
            ),
        ]
        return reduce(DataFrame.union, result_sets)

    def publish(self, output_path: str) -> None:
        """Overwrite ``panels`` and ``headline`` under ``output_path``, each with one JSON Lines file.

        Both row counts are bounded by the number of labels, regardless of warehouse size.
        """
        for name, df in {"panels": self.panels(), "headline": self.headline()}.items():
            timestamped_df = df.withColumn("generated_at", lit(self.generated_at))
            timestamped_df.repartition(1).write.mode("overwrite").json(
                f"{output_path}/{name}"
            )
