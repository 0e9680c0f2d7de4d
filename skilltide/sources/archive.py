"""Restore landing files from a table of archived lines.

The table has the columns ``source, ingestion_date, file_name, line_no, modified_at, line``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    lit,
    regexp_replace,
    regexp_substr,
    split,
    unhex,
    unix_seconds,
    when,
)

from skilltide.operators.normalize import INGESTION_DATE
from skilltide.sources.files import Files

LINES_PER_PART = 100_000

# Names that allow path traversal, or that Spark would skip, misread or try to decompress.
_UNSAFE_FILE_NAME_PATTERN = (
    r"(?i)[/:]|%\p{XDigit}|\A[._]|\.(gz|gzip|bz2|deflate|lz4|snappy|zstd?)\z"
)

Batches = Iterator[pa.RecordBatch]


def restore_files(
    archive: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_PART
) -> int:
    """Restore files to ``output_dir``, partitioned by feed and date, and return the file count.

    Each file is written atomically. Large files are split into parts with the same name in
    ``piece-<n>`` subdirectories, so no task has to write an entire large file. Names that Spark
    could not read back are percent-encoded. On storage accessible only through Hadoop, Spark's
    writer creates one directory per file, named after it, and modification times are not preserved.
    """
    files = Files(archive.sparkSession, output_dir)
    part_index = floor((col("line_no") - 1) / lines_per_piece)
    root_uri = files.uri(output_dir).replace("s3a://", "s3://", 1)
    if not _arrow_can_reach(root_uri):
        files.make_folder(output_dir)
        return _write_folders(archive.withColumn("piece", part_index), output_dir)
    mtime = unix_seconds("modified_at").alias("modified")
    lines = archive.select(
        _relative_path(part_index).alias("path"), "line_no", mtime, "line"
    )
    sorted_lines = lines.repartition("path").sortWithinPartitions("path", "line_no")
    return sorted_lines.mapInArrow(_make_file_writer(root_uri), "path string").count()


def archived_name_from_path(path: Column) -> Column:
    """Decode the original name of a file restored as a directory; null for any other path."""
    encoded = regexp_substr(
        path, lit(r"(?<=/name=x)\p{XDigit}+(?=/piece=-?\d+/[^/]+\z)")
    )
    return unhex(encoded).cast("string")


def _relative_path(part_index: Column) -> Column:
    subdir = when(part_index > 0, format_string("piece-%d/", part_index)).otherwise("")
    source = _escape_file_name(col("source"))
    name = _escape_file_name(col("file_name"))
    return format_string(
        f"source=%s/{INGESTION_DATE}=%s/%s%s",
        source,
        col(INGESTION_DATE).cast("string"),
        subdir,
        name,
    )


def _escape_file_name(name: Column) -> Column:
    percent_encoded = regexp_replace(F.hex(name), "..", "%$0")
    return when(name.rlike(_UNSAFE_FILE_NAME_PATTERN), percent_encoded).otherwise(name)


def _arrow_can_reach(root_uri: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(root_uri)
        fs.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def _make_file_writer(root_uri: str) -> Callable[[Batches], Batches]:
    """Build a task function that writes sorted lines to named files, which Spark's writer cannot.

    It is nested so that it is pickled by value and executors do not need this package installed.
    """

    def write_file(fs: FileSystem, target_path: str, rows: Iterable[dict]) -> None:
        # Write to a hidden temp file so a failed or retried task leaves no partial file to ingest.
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid4().hex}"
        fs.create_dir(parent_dir)
        mtime = float("inf")
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for row in rows:
                stream.write(f"{row['line']}\n".encode())
                mtime = min(mtime, row["modified"])
        if isinstance(fs, LocalFileSystem):
            os.utime(temp_path, (mtime, mtime))
        fs.move(temp_path, target_path)

    def write_files(batches: Batches) -> Batches:
        fs, base_path = FileSystem.from_uri(root_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, lines in groupby(rows, key=lambda row: row["path"]):
            write_file(fs, f"{base_path}/{path}", lines)
            yield pa.record_batch({"path": [path]})

    return write_files


def _write_folders(archive: DataFrame, output_dir: str) -> int:
    """Write one partition directory per file with Spark's writer, skipping existing ones."""
    partition_cols = ("source", INGESTION_DATE, "name", "piece")
    lines = archive.withColumn("name", concat(lit("x"), F.hex("file_name")))
    partition_path = concat_ws(
        "/", *(concat(lit(f"{column}="), column) for column in partition_cols)
    )
    reader = archive.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    parent_dirs = F.slice(
        split("path", "/"), -len(partition_cols) - 1, len(partition_cols)
    )
    existing_partitions = reader.load(output_dir).select(
        array_join(parent_dirs, "/").alias("place")
    )
    missing_lines = lines.withColumn("place", partition_path).join(
        existing_partitions, "place", "left_anti"
    )
    sorted_lines = missing_lines.repartition("place").sortWithinPartitions(
        *partition_cols, "line_no"
    )
    writer = sorted_lines.select(*partition_cols, "line").write.option(
        "maxRecordsPerFile", 0
    )
    writer.mode("append").partitionBy(*partition_cols).text(
        output_dir, compression="none"
    )
    return lines.select(*partition_cols).distinct().count()
