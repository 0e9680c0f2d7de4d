"""Parquet tables with idempotent writes for safe retries. Each table has one writer at a time.

Batch jobs overwrite a table or some of its partitions. Streaming jobs write each micro-batch to a
versioned directory, so a retry with the same version overwrites the previous attempt.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, rank
from pyspark.sql.types import StructType

from skilltide.concurrency import run_concurrently
from skilltide.operators.joins import KeyFilter
from skilltide.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Files

REMOVED = "_removed"
MAX_OPEN_AMENDMENTS = 32


class VersionStore:
    """Versioned Parquet directories. A version is committed once its manifest is written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = Files(spark, path)

    def write(self, version: int, rows: DataFrame, note: str = "") -> DataFrame:
        """Write ``rows`` as a version, overwriting any previous attempt, and read them back."""
        return _store(self._files, self.folder(version), rows, note)

    def mark(self, version: int, note: str = "") -> None:
        """Commit a metadata-only version with an empty schema, unless it is already committed."""
        if not self.is_finished(version):
            _Manifest(StructType(), note).write(self._files, self.folder(version))

    def numbers(self, after: int = -1, through: int | None = None) -> list[int]:
        """List committed versions in a range, ascending. Assumes they are written in order."""
        latest_version = self.latest(through)
        return (
            []
            if latest_version is None
            else [v for v in self._started(latest_version) if v > after]
        )

    def latest(self, through: int | None = None) -> int | None:
        """Return the latest committed version, if any."""
        return next(filter(self.is_finished, reversed(self._started(through))), None)

    def has_unfinished(self) -> bool:
        """Return whether the latest version is still being written or was interrupted."""
        return not all(map(self.is_finished, self._started(None)[-1:]))

    def is_finished(self, version: int) -> bool:
        """Return whether a version is committed."""
        return _Manifest.exists(self._files, self.folder(version))

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/_version={version}"

    def schema(self, version: int) -> StructType:
        """Return the schema of a committed version without opening its data files."""
        return _Manifest.read(self._files, self.folder(version)).schema

    def note(self, version: int) -> str:
        """Return the note stored in a committed version's manifest."""
        return _Manifest.read(self._files, self.folder(version)).note

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions using the schema of the latest one."""
        return self.read_numbered(*versions).drop("_version")

    def read_numbered(self, *versions: int) -> DataFrame:
        """Like :meth:`read`, but include each row's version in a ``_version`` column."""
        schema = self.schema(max(versions)).add("_version", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, versions))

    def read_latest(self, through: int | None = None) -> DataFrame | None:
        """Read the latest committed version, if any."""
        version = self.latest(through)
        return None if version is None else self.read(version)

    def _started(self, through: int | None) -> list[int]:
        names = self._files.names_in(self.path)
        versions = (
            int(name.split("=")[1]) for name in names if name.startswith("_version=")
        )
        return sorted(
            version for version in versions if through is None or version <= through
        )


class Table:
    """A plain Parquet table, optionally partitioned by the ``partition_by`` column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._files = Files(spark, path)

    @property
    def name(self) -> str:
        """The table name, taken from the last path segment."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def exists(self) -> bool:
        """Whether the table has been committed, by this class or by any other Spark job."""
        return self._has_manifest() or self._files.exists(f"{self.path}/_SUCCESS")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, and read it back.

        Directories containing unrelated files are rejected, so a mistyped path cannot erase them.
        """
        allowed_prefixes = ("part-", "_", ".", f"{self.partition_by}=")
        names = [] if self._has_manifest() else self._files.names_in(self.path)
        if unexpected_names := [
            name for name in names if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"{self.path} is not a table: it holds {unexpected_names[0]}"
            )
        return _store(self._files, self.path, rows, partition_by=self.partition_by)

    def replace_partitions(self, rows: DataFrame, values: Sequence[date]) -> None:
        """Overwrite date partitions with ``rows``, which must be read from another stored table.

        Partitions listed in ``values`` but missing from the source table are truncated.
        """
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, partitionBy=self.partition_by)
        source_partitions = {path.split("/")[-2] for path in rows.inputFiles()}
        empty_df = rows.drop(self.partition_by).limit(0)
        for partition in {
            f"{self.partition_by}={value}" for value in values
        } - source_partitions:
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def read(self) -> DataFrame:
        """Read the table, raising an error if it is missing or partially written."""
        if not self.exists:
            raise FileNotFoundError(f"no finished table at {self.path}")
        if not self._has_manifest():
            return self.spark.read.parquet(self.path)
        schema = _Manifest.read(self._files, self.path).schema
        return self.spark.read.schema(schema).parquet(self.path)

    def _has_manifest(self) -> bool:
        return _Manifest.exists(self._files, self.path)


class KeyedTable:
    """A merge-on-read table for streaming upserts. Each amendment replaces all rows for its keys.

    Amendments are periodically compacted into a snapshot, which alternates between two directories.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.key = list(key)
        self._amendments = VersionStore(spark, f"{path}/amendments")
        self._snapshots = VersionStore(spark, f"{path}/snapshots")

    def amend(self, version: int, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` and read them back. A row with ``_removed`` set to true deletes its key.

        Versions must not decrease; repeating the latest version overwrites it.
        """
        snapshot_version, slot = self._snapshot(version - 1)
        uncompacted_versions = self._amendments.numbers(snapshot_version, version - 1)
        if len(uncompacted_versions) >= MAX_OPEN_AMENDMENTS:
            snapshot_df = self.read_if_written(uncompacted_versions[-1])
            self._snapshots.write(
                1 if slot == 0 else 0, snapshot_df, note=str(uncompacted_versions[-1])
            )
        if REMOVED not in rows.columns:
            rows = rows.withColumn(REMOVED, lit(False))
        return self._amendments.write(version, rows)

    def read_if_written(
        self, through: int | None = None, only: KeyFilter | None = None
    ) -> DataFrame | None:
        """Read the table as of version ``through`` (default: latest); ``None`` if not yet written.

        ``only`` filters the table to a subset of keys and is applied before any shuffle.
        """
        snapshot_version, slot = self._snapshot(through)
        base_df = None if slot is None else self._snapshots.read(slot)
        versions = self._amendments.numbers(snapshot_version, through)
        changes_df = self._amendments.read_numbered(*versions) if versions else None
        if only is not None:
            base_df, changes_df = (
                None if df is None else only(df) for df in (base_df, changes_df)
            )
        if changes_df is None:
            return base_df
        latest_df = changes_df
        if len(versions) > 1:
            version_window = Window.partitionBy(*self.key).orderBy(desc("_version"))
            latest_df = changes_df.withColumn(
                "_age", rank().over(version_window)
            ).filter("_age = 1")
        latest_df = latest_df.filter(~col(REMOVED)).drop("_age", "_version", REMOVED)
        if base_df is None:
            return latest_df
        return (
            base_df.join(changes_df, self.key, "left_anti")
            .select(*base_df.columns)
            .unionByName(latest_df)
        )

    def _snapshot(self, through: int | None) -> tuple[int, int | None]:
        """Return the last compacted version and slot of the latest snapshot up to ``through``."""
        slots = filter(self._snapshots.is_finished, (0, 1))
        snapshots = [(int(self._snapshots.note(slot)), slot) for slot in slots]
        return max(
            (s for s in snapshots if through is None or s[0] <= through),
            default=(-1, None),
        )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or directory as a file stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def replace_all(dfs_by_table: Mapping[Table, DataFrame]) -> dict[str, int]:
    """Overwrite several tables concurrently and return the number of rows written to each."""

    def write_table(table: Table) -> tuple[str, int]:
        observation = Observation()
        table.replace(
            dfs_by_table[table].observe(observation, count("*").alias("rows"))
        )
        return table.name, observation.get["rows"]

    spark = next(iter(dfs_by_table)).spark
    return dict(
        run_concurrently(spark, [partial(write_table, table) for table in dfs_by_table])
    )


@dataclass(frozen=True)
class _Manifest:
    """A metadata file written after a directory's data files, serving as its commit marker."""

    schema: StructType
    note: str

    NAME = "_manifest.json"

    @classmethod
    def exists(cls, files: Files, directory: str) -> bool:
        return files.exists(f"{directory}/{cls.NAME}")

    @classmethod
    def read(cls, files: Files, directory: str) -> _Manifest:
        payload = json.loads(files.read_text(f"{directory}/{cls.NAME}"))
        return cls(StructType.fromJson(payload["schema"]), payload["note"])

    def write(self, files: Files, directory: str) -> None:
        payload = {"schema": self.schema.jsonValue(), "note": self.note}
        files.create_text(f"{directory}/{self.NAME}", json.dumps(payload))


def _store(
    files: Files,
    directory: str,
    rows: DataFrame,
    note: str = "",
    partition_by: str | None = None,
) -> DataFrame:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(directory, partitionBy=partition_by)
    _Manifest(rows.schema, note).write(files, directory)
    return rows.sparkSession.read.schema(rows.schema).parquet(directory)
