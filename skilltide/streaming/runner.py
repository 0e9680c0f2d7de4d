"""Run streaming queries as scheduled jobs: process all available data, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from skilltide.session import is_local_mode, session_defaults

BatchHandler = Callable[[DataFrame, int], object]

# Rows can arrive arbitrarily late, so state is never evicted and must be kept off the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, a file stream launches one task per file in a batch just to look up its size.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_available_now(
    stream_df: DataFrame, checkpoint_dir: str, handler: BatchHandler
) -> None:
    """Call ``handler(batch_df, batch_id)`` on all new rows, or on an aggregation's updated groups.

    A failed batch is retried with the same ID, so ``handler`` must be idempotent: it must write
    under that batch ID and depend only on output stored by earlier batches.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with session_defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        writer.foreachBatch(handler).trigger(
            availableNow=True
        ).start().awaitTermination()


def run_available_now_stateful(
    stream_df: DataFrame, checkpoint_dir: str, handler: BatchHandler
) -> None:
    """Call :func:`run_available_now` with a RocksDB state store unless the session overrides it."""
    spark = stream_df.sparkSession
    config = dict(_ROCKSDB_STATE_CONFIG)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and AQE cannot coalesce them.
        config["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_defaults(spark, config):
        run_available_now(stream_df, checkpoint_dir, handler)
