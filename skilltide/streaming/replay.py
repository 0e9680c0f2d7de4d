"""Replay historical data to a streaming job in batches ("waves"), in original arrival order.

Used to backfill new streaming jobs and to test restarts: the job stops after each wave and
resumes from its checkpoint for the next. Every row is delivered unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise, product

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from skilltide.concurrency import run_concurrently
from skilltide.dataset import Dataset
from skilltide.feeds import FEEDS, Feed
from skilltide.operators.normalize import (
    INGESTION_DATE,
    INGESTED_AT,
    union_across_feeds,
    normalize,
)
from skilltide.operators.ranking import top_fraction_conditions
from skilltide.sources.bronze import BronzeTable, mapped_schema
from skilltide.sources.files import Files
from skilltide.sources.landing import LandingZone
from skilltide.sources.scratch import staged, temporary_folder
from skilltide.streaming.ingest import ingest

NUM_WAVES = 3
# History is time-ordered, so few tasks write each wave. Small row groups keep reads parallel.
_ROW_GROUP_BYTES = 4 << 20
_FILE_KEY = ["source", INGESTION_DATE, "file_name"]
_SIMULATED_FAILURE_MESSAGE = "ingest broken off to rehearse recovery"


def replay_bronze(
    dataset: Dataset,
    job: Callable[[DataFrame], object],
    get_fields: Callable[[Feed], Sequence[str]] = lambda feed: feed.fields,
    waves: int = NUM_WAVES,
) -> None:
    """Call ``job`` with a stream of the dataset's sightings, once per wave of ingestion runs.

    Only the raw fields returned by ``get_fields`` are copied; the rest are read as null.
    """
    spark = dataset.spark
    wave_filters = _ingest_time_range_filters(dataset.sightings(), waves)
    with temporary_folder(spark, "replay") as temp_dir:
        files = Files(spark, temp_dir)

        def stage_wave(feed: Feed, wave_index: int) -> None:
            wave_df = (
                dataset.bronze(feed)
                .filter(wave_filters[wave_index])
                .select(*get_fields(feed), INGESTION_DATE, INGESTED_AT)
            )
            writer = wave_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(f"{temp_dir}/waiting/{feed.name}/{wave_index}")
            files.make_folder(f"{temp_dir}/delivered/{feed.name}")

        def read_feed_stream(feed: Feed) -> DataFrame:
            reader = spark.readStream.schema(mapped_schema(feed))
            raw_df = reader.parquet(
                f"{temp_dir}/delivered/{feed.name}", recursiveFileLookup=True
            )
            return normalize(raw_df, feed)

        run_concurrently(
            spark, [partial(stage_wave, *args) for args in product(FEEDS, range(waves))]
        )
        sightings = union_across_feeds(read_feed_stream)
        for wave_index in range(waves):
            for subdir in (f"{feed.name}/{wave_index}" for feed in FEEDS):
                files.move(
                    f"{temp_dir}/waiting/{subdir}", f"{temp_dir}/delivered/{subdir}"
                )
            job(sightings)


def restore_in_waves(
    archive_df: DataFrame, landing: LandingZone, waves: int = NUM_WAVES
) -> Iterator[int]:
    """Restore archived files in arrival order, yielding the file count after each wave.

    Empty waves are skipped, which only happens when there are fewer files than waves.
    """
    arrivals_df = archive_df.groupBy(*_FILE_KEY).agg(
        unix_micros(F.min("arrived_at")).alias("arrived")
    )
    with staged(arrivals_df, "arrivals") as files_df:
        cumulative_fractions = (
            Fraction(wave_number, waves) for wave_number in range(1, waves + 1)
        )
        cumulative_filters = [
            lit(False),
            *top_fraction_conditions(
                files_df, ["arrived", *_FILE_KEY], *cumulative_fractions
            ),
        ]
        for previous_filter, current_filter in pairwise(cumulative_filters):
            wave_df = files_df.filter(current_filter & ~previous_filter)
            if num_restored := landing.restore(
                archive_df.join(wave_df, _FILE_KEY, "left_semi")
            ):
                yield num_restored


def simulate_ingest_failure(landing: LandingZone, table: BronzeTable) -> bool:
    """Start an ingest and fail it after rows are written but before the checkpoint is committed.

    Returns True if the failure was triggered, or False if there were no new files.
    """

    def raise_simulated_failure(batch_id: int) -> None:
        raise RuntimeError(_SIMULATED_FAILURE_MESSAGE)

    try:
        ingest(landing, table, after_batch=raise_simulated_failure)
    except StreamingQueryException as exc:
        if _SIMULATED_FAILURE_MESSAGE not in str(exc):
            raise
        return True
    return False


def _ingest_time_range_filters(df: DataFrame, num_ranges: int) -> list[Column]:
    """Split the ingestion period into equal ranges and return pushdown-friendly filters."""
    micros = unix_micros(INGESTED_AT)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).fillna(0).first()
    boundaries = (
        min_micros + (max_micros + 1 - min_micros) * i // num_ranges
        for i in range(num_ranges + 1)
    )
    timestamps = [timestamp_micros(lit(boundary)) for boundary in boundaries]
    ingested_at = col(INGESTED_AT)
    return [
        (ingested_at >= start) & (ingested_at < stop)
        for start, stop in pairwise(timestamps)
    ]
