"""Register warehouse tables so that sessions sharing only the catalog can query them by name."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skilltide.functions.columns import quoted
from skilltide.sources.bronze import SOURCE_FILE, BronzeTable
from skilltide.sources.files import Files
from skilltide.sources.tables import Table


class Namespace:
    """The catalog database for one layer. Tables are external, so their files are not moved.

    Re-registering a table refreshes its schema and partitions.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = quoted(name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {self._location(path)}"
        )

    def enter(self, table: Table) -> None:
        """Register a Silver or Gold table under its own name."""
        self._enter_folder(
            table.name, table.path, table.read().schema, table.partition_by
        )

    def enter_bronze(self, table: BronzeTable) -> None:
        """Register ``<feed>_postings``, a view over the committed batches and adopted history."""
        prefix = table.feed.name
        schema = table.read().schema
        versioned_schema = StructType([*schema]).add("_version", "long")
        batches_table = self._enter_folder(
            f"{prefix}_batches", table.batches_path, versioned_schema, "_version"
        )
        last_batch = -1 if table.last_batch is None else table.last_batch
        queries = [
            f"SELECT * EXCEPT (_version) FROM {batches_table} WHERE _version <= {last_batch}"
        ]
        if table.adopted_path is not None:
            history_relation = self._enter_folder(
                f"{prefix}_history", table.adopted_path, schema
            )
            if table.withdrawn_path is not None:
                withdrawn_schema = StructType().add(SOURCE_FILE, "string")
                withdrawn_table = self._enter_folder(
                    f"{prefix}_withdrawn", table.withdrawn_path, withdrawn_schema
                )
                history_relation += (
                    f" ANTI JOIN {withdrawn_table} USING ({SOURCE_FILE})"
                )
            queries.append(
                f"SELECT {', '.join(map(quoted, schema.names))} FROM {history_relation}"
            )
        view_name = f"{self.name}.{quoted(f'{prefix}_postings')}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(queries)}"
        )

    def _enter_folder(
        self,
        table_name: str,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> str:
        name = f"{self.name}.{quoted(table_name)}"
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            # Dropping a managed table would delete its files.
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists, and is not a table that was published here"
                )
            self.spark.sql(f"DROP TABLE {name}")
        columns_ddl = ", ".join(
            f"{quoted(c.name)} {c.dataType.simpleString()}" for c in schema
        )
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        if partition_by:
            Files(self.spark, path).make_folder(path)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {self._location(path)}"
        )
        if partition_by:
            catalog.recoverPartitions(name)
        return name

    def _location(self, path: str) -> str:
        absolute_path = Files(self.spark, path).absolute(path)
        return "'" + absolute_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
