"""SparkSession setup tuned for this library. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a call site for every expression makes compiling the rules several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The rules compile to many generated classes; caching keeps them JIT-optimized across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Postings compress well and are expensive to search, so even small partitions justify a task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A response or description can be hundreds of kilobytes, and a whole batch is held in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("skilltide").config(
        map=_STARTUP_CONFIG | dict(config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_config_defaults(spark, _DEFAULT_CONFIG)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset session config keys for the duration of a ``with`` block."""
    applied_keys = _apply_config_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
