"""Bronze layer: one append-only table per feed, storing every landed line with string fields."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    unix_micros,
)
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from skilltide.feeds import Feed
from skilltide.functions.columns import quoted, with_column_no_pushdown
from skilltide.functions.json_text import extract_json_fields, extract_json_keys
from skilltide.functions.text import is_blank
from skilltide.operators.normalize import INGESTION_DATE, INGESTED_AT, normalize, stack
from skilltide.sources.constants import create_empty_df
from skilltide.sources.files import Files
from skilltide.sources.tables import VersionStore, stream_parquet

CORRUPT_RECORD = "_corrupt_record"
SOURCE_FILE = "_source_file"
PROVENANCE_COLUMNS = ("_source", "_ingested_at")
MAX_FIELDS = 100_000

_EPOCH = datetime.fromtimestamp(0, UTC)
_MICROSECOND = timedelta(microseconds=1)
_LINEAGE_SCHEMA = StructType(
    [
        StructField(CORRUPT_RECORD, StringType()),
        StructField(INGESTION_DATE, DateType()),
        StructField(INGESTED_AT, TimestampType()),
        StructField(SOURCE_FILE, StringType()),
    ]
)
_RESERVED_COLUMNS = (*_LINEAGE_SCHEMA.names, "_version", "_metadata")


def mapped_schema(feed: Feed, *extra_fields: str) -> StructType:
    """Return the Bronze schema that downstream jobs rely on. Missing columns are read as null."""
    fields = (
        StructField(name, StringType())
        for name in (*feed.fields, *extra_fields, *PROVENANCE_COLUMNS)
    )
    return StructType([*fields, *_LINEAGE_SCHEMA])


class _TableSummary(NamedTuple):
    """Cumulative table metadata, stored with each batch to avoid rescanning earlier rows."""

    rows: int
    last_ingest: int | None
    columns: dict[str, str]

    def plus(self, newer: _TableSummary) -> _TableSummary:
        ingest_times = (
            summary.last_ingest for summary in (self, newer) if summary.rows
        )
        return _TableSummary(
            self.rows + newer.rows, max(ingest_times, default=None), newer.columns
        )


class BronzeTable:
    """A feed's raw history, stored as one directory per ingested batch.

    The schema evolves as the feed adds fields. Each batch is written with all known columns, so
    the latest batch defines the table schema, and columns added later are null in older rows.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.spark = spark
        self.path = path
        self.feed = feed
        self._files = Files(spark, path)
        self.batches_path = f"{path}/batches"
        self._batches = VersionStore(spark, self.batches_path)
        self._adopted_file = f"{path}/adopted_history"
        self._adopted_summary = VersionStore(spark, f"{path}/adopted_summary")
        self._quarantine = VersionStore(spark, f"{path}/quarantine")
        self._withdrawn = VersionStore(spark, f"{path}/withdrawn_files")
        self._purged_batch = VersionStore(spark, f"{path}/purged_batch")

    @property
    def name(self) -> str:
        """The table name used in reports and views."""
        return f"bronze_{self.feed.name}"

    @property
    def last_batch(self) -> int | None:
        """The ID of the latest committed batch."""
        return self._batches.latest()

    @property
    def adopted_path(self) -> str | None:
        """The path of the adopted historical table, if any."""
        exists = self._files.exists(self._adopted_file)
        return self._files.read_text(self._adopted_file) if exists else None

    @property
    def withdrawn_path(self) -> str | None:
        """The path of the table listing all withdrawn files, if any."""
        latest_version = self._withdrawn.latest()
        return (
            None if latest_version is None else self._withdrawn.folder(latest_version)
        )

    def checkpoint(self) -> str:
        """Return the checkpoint location that tracks which files have been ingested.

        Losing it would restart the batch IDs, so new batches would be skipped as already committed.
        """
        checkpoint_dir = f"{self.path}/checkpoint"
        if self.last_batch is not None and not self._files.exists(checkpoint_dir):
            raise FileNotFoundError(
                f"{self.name} has rows, but its checkpoint {checkpoint_dir} is missing"
            )
        return checkpoint_dir

    def adopt(self, history_path: str) -> None:
        """Bootstrap a new table from an existing one, whose rows are read in place."""
        history_path = Files(self.spark, history_path).absolute(history_path)
        existing_path = self.adopted_path
        if existing_path is None:
            self._files.create_text(self._adopted_file, history_path)
        elif existing_path != history_path:
            raise ValueError(
                f"{self.name} already starts with the history at {existing_path}"
            )

    def append(self, lines_df: DataFrame, batch_id: int, ingested_at: datetime) -> None:
        """Append landed lines as a batch, exactly once. Replaying a committed batch is a no-op."""
        if self._batches.latest(through=batch_id) == batch_id:
            return
        lines_df = lines_df.filter(~is_blank(col("line")))
        previous_summary, (line_count, fields) = _load_summary(
            self._batches, batch_id - 1
        ), _profile_lines(lines_df)
        column_mapping = self._widened(previous_summary.columns, fields)
        if len(column_mapping) > MAX_FIELDS:
            raise ValueError(
                f"batch {batch_id} would give {self.name} over {MAX_FIELDS} columns"
            )
        values = extract_json_fields(col("line"), list(column_mapping))
        timestamped_df = lines_df.withColumn(INGESTED_AT, lit(ingested_at))
        batch_df = with_column_no_pushdown(timestamped_df, "parsed", values).selectExpr(
            *(
                f"get(parsed, {index}) AS {quoted(name)}"
                for index, name in enumerate(column_mapping.values())
            ),
            f"if(parsed IS NULL, line, NULL) AS {CORRUPT_RECORD}",
            INGESTION_DATE,
            INGESTED_AT,
            SOURCE_FILE,
        )
        batch_summary = _TableSummary(
            line_count, (ingested_at - _EPOCH) // _MICROSECOND, column_mapping
        )
        self._batches.write(
            batch_id, batch_df, json.dumps(previous_summary.plus(batch_summary))
        )

    def withdraw(self, files_df: DataFrame) -> DataFrame:
        """Quarantine and return all rows from the files listed in ``_source_file``.

        Affected batches are rewritten. Adopted history is read-only, so its withdrawn rows are
        filtered out at read time instead. After a failure, retry this call.
        """
        self.repair()
        matched_df = _filter_by_source_file(self.read(), files_df, "left_semi")
        if not matched_df.isEmpty():
            version = (self._withdrawn.latest() or 0) + 1
            self._quarantine.write(version, matched_df)
            quarantined_df = self._quarantine.read(*range(1, version + 1))
            self._withdrawn.write(version, quarantined_df.groupBy(SOURCE_FILE).count())
        if batch_ids := self._batches.numbers():
            affected_df = _filter_by_source_file(
                self._batches.read_numbered(*batch_ids), files_df, "left_semi"
            )
            for (batch_id,) in affected_df.select("_version").distinct().collect():
                self._purge(batch_id)
        return _filter_by_source_file(self.quarantined(), files_df, "left_semi")

    def repair(self) -> None:
        """Complete any batch rewrite left unfinished by an interrupted withdrawal."""
        if self._purged_batch.is_finished(0):
            batch_id, note = json.loads(self._purged_batch.note(0))
            if not self._batches.is_finished(batch_id):
                self._batches.write(batch_id, self._purged_batch.read(0), note)

    def quarantined(self) -> DataFrame:
        """Return the withdrawn rows with their original values."""
        return self._read(self._quarantine, self._withdrawn.numbers())

    def field_columns(self) -> dict[str, str]:
        """Return the mapping from each ingested record field to its column name."""
        return _load_summary(self._batches).columns

    def read(self) -> DataFrame:
        """Read all rows. Columns required by Silver are present even if no record has them yet."""
        batches_df = self._read_batches(self._batches.numbers())
        history_path = self.adopted_path
        if history_path is None:
            return batches_df
        history_df = self.spark.read.option("mergeSchema", True).parquet(history_path)
        return batches_df.unionByName(
            self._in_force(history_df), allowMissingColumns=True
        )

    def read_mapped(self, *extra_fields: str) -> DataFrame:
        """Read all rows with only the :func:`mapped_schema` columns, avoiding schema inference."""
        schema = mapped_schema(self.feed, *extra_fields)
        batches_df = self._read_batches(self._batches.numbers(), *extra_fields)
        dfs = [batches_df.select(*map(quoted, schema.names))]
        if history_path := self.adopted_path:
            dfs.append(
                self._in_force(self.spark.read.schema(schema).parquet(history_path))
            )
        return stack(dfs)

    def sightings(self) -> DataFrame:
        """Return all rows normalized to the common schema."""
        return normalize(self.read_mapped(), self.feed)

    def sightings_after(self, batch_id: int | None) -> DataFrame:
        """Return sightings after ``batch_id`` (all batches if ``None``), excluding adopted rows."""
        batch_ids = self._batches.numbers(after=-1 if batch_id is None else batch_id)
        return normalize(self._read_batches(batch_ids), self.feed)

    def stream_sightings(self) -> DataFrame:
        """Return all sightings as a stream, which must only run between ingests.

        An uncommitted batch is rewritten on retry, so a stream that read it would get duplicates.
        """
        if self._batches.has_unfinished():
            raise RuntimeError(f"the last ingest into {self.name} has not finished")
        schema = mapped_schema(self.feed)
        self._files.make_folder(self._batches.path)
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        dfs = [reader.parquet(self._batches.path)]
        if history_path := self.adopted_path:
            dfs.append(stream_parquet(self.spark, history_path, schema))
        return normalize(self._in_force(stack(dfs)), self.feed)

    def row_count(self) -> int:
        """Return the row count, using the running totals stored with each batch."""
        withdrawn_df = self._withdrawn.read_latest()
        withdrawn_count = (
            0 if withdrawn_df is None else withdrawn_df.agg(F.sum("count")).first()[0]
        )
        return self._summary().rows - withdrawn_count

    def last_ingested_at(self) -> datetime | None:
        """Return the latest ingestion timestamp, or ``None`` if no rows have been ingested."""
        micros = self._summary().last_ingest
        return None if micros is None else _EPOCH + micros * _MICROSECOND

    def _read_batches(self, batch_ids: list[int], *extra_fields: str) -> DataFrame:
        return self._in_force(self._read(self._batches, batch_ids, *extra_fields))

    def _read(
        self, store: VersionStore, versions: list[int], *extra_fields: str
    ) -> DataFrame:
        schema = mapped_schema(self.feed, *extra_fields)
        if not versions:
            return create_empty_df(self.spark, schema.toDDL())
        df = store.read(*versions)
        missing_columns = [name for name in schema.names if name not in df.columns]
        return df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))

    def _in_force(self, df: DataFrame) -> DataFrame:
        """Filter out withdrawn rows."""
        withdrawn_df = self._withdrawn.read_latest()
        return (
            df
            if withdrawn_df is None
            else _filter_by_source_file(df, withdrawn_df, "left_anti")
        )

    def _purge(self, batch_id: int) -> None:
        """Rewrite a batch without withdrawn rows, staging a copy first for failure recovery."""
        note = json.dumps([batch_id, self._batches.note(batch_id)])
        staged_df = self._purged_batch.write(
            0, self._in_force(self._batches.read(batch_id)), note
        )
        self._batches.write(batch_id, staged_df, json.loads(note)[1])

    def _summary(self) -> _TableSummary:
        """Summarize all rows ever ingested. Adopted history is counted once, on first use."""
        if self.adopted_path is not None and self._adopted_summary.latest() is None:
            history_df = self.spark.read.schema(_LINEAGE_SCHEMA).parquet(
                self.adopted_path
            )
            stats = history_df.agg(count("*"), unix_micros(F.max(INGESTED_AT))).first()
            self._adopted_summary.mark(0, json.dumps(_TableSummary(*stats, {})))
        return _load_summary(self._adopted_summary).plus(_load_summary(self._batches))

    def _widened(
        self, column_mapping: dict[str, str], fields: Iterable[str]
    ) -> dict[str, str]:
        """Map each new field to a column name, appending underscores to resolve collisions.

        Unlike JSON keys, Spark column names are case-insensitive, so ``Title`` becomes ``Title_``.
        """
        updated_mapping = dict(column_mapping)
        expected_fields = (*self.feed.fields, *PROVENANCE_COLUMNS)
        used_names = {
            name.lower()
            for name in (
                "",
                *_RESERVED_COLUMNS,
                *expected_fields,
                *column_mapping.values(),
            )
        }
        for field in sorted(set(fields) - set(column_mapping), key=str.swapcase):
            column = field
            while column.lower() in used_names and field not in expected_fields:
                column += "_"
            used_names.add(column.lower())
            updated_mapping[field] = column
        return updated_mapping


def _profile_lines(lines_df: DataFrame) -> tuple[int, list[str]]:
    """Return the line count and the distinct field names, computed in a single pass."""
    line_sentinel = array(lit(None).cast("string"))
    names = explode(
        coalesce(concat(line_sentinel, extract_json_keys(col("line"))), line_sentinel)
    )
    field_counts = dict(
        lines_df.select(names.alias("name"))
        .groupBy("name")
        .count()
        .take(MAX_FIELDS + 2)
    )
    return field_counts.pop(None, 0), list(field_counts)


def _load_summary(store: VersionStore, through: int | None = None) -> _TableSummary:
    version = store.latest(through)
    return (
        _TableSummary(0, None, {})
        if version is None
        else _TableSummary(*json.loads(store.note(version)))
    )


def _filter_by_source_file(df: DataFrame, files_df: DataFrame, how: str) -> DataFrame:
    """Apply a semi or anti join on the source file, preserving column order."""
    return df.join(files_df.select(SOURCE_FILE), SOURCE_FILE, how).select(
        *map(quoted, df.columns)
    )
