"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skilltide.session import is_local_mode, session_defaults
from skilltide.sources.files import Files

# Without this, adaptive query execution cannot split or coalesce the partitions of a cached plan.
_ADAPTIVE_CACHE_CONFIG = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a fresh folder under ``spark.checkpoint.dir``."""
    return f"{_scratch_prefix(spark, label)}-{uuid4().hex}"


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """A fresh folder under ``spark.checkpoint.dir`` that lasts as long as a ``with`` block."""
    prefix = _scratch_prefix(spark, label)
    return Files(spark, prefix).temporary_folder(prefix)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    Unlike caching, this truncates lineage, survives executor loss and gives Spark the actual size.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the context exits."""
    with temporary_folder(df.sparkSession, label) as temp_dir:
        yield _write_and_read(df, f"{temp_dir}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors until the context exits. Lost partitions are recomputed."""
    with session_defaults(df.sparkSession, _ADAPTIVE_CACHE_CONFIG):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_prefix(spark: SparkSession, label: str) -> str:
    return f"{_shared_root(spark).rstrip('/')}/skilltide-{label}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _single_machine_root()


@cache
def _single_machine_root() -> str:
    """Return a per-process temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="skilltide-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{Path(temp_dir.name).as_posix()}"
