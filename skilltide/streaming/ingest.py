"""Append newly landed files to Bronze with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from skilltide.concurrency import run_concurrently
from skilltide.sources.bronze import BronzeTable
from skilltide.sources.landing import LandingZone
from skilltide.streaming.runner import run_available_now

log = logging.getLogger(__name__)


def ingest(
    landing: LandingZone,
    table: BronzeTable,
    ingested_at: datetime | None = None,
    max_files_per_batch: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> int:
    """Append the feed's unprocessed files to the table and return its total row count.

    All rows in a run share ``ingested_at``. ``after_batch`` is called with each batch ID after the
    rows are written and before the stream commits the batch to its checkpoint.
    """
    table.repair()
    ingested_at = ingested_at or next_ingest_time([table])

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        table.append(lines_df, batch_id, ingested_at)
        if after_batch is not None:
            after_batch(batch_id)

    run_available_now(
        landing.stream_lines(table.feed, max_files_per_batch),
        table.checkpoint(),
        write_batch,
    )
    row_count = table.row_count()
    log.info("%s holds %d rows", table.name, row_count)
    return row_count


def next_ingest_time(tables: Sequence[BronzeTable]) -> datetime:
    """Return the current time, or just after the tables' last ingest if the clock is behind it.

    First-seen content is chosen by ingestion time, so a new run must never sort before an old one.
    """
    last_ingest_times = run_concurrently(
        tables[0].spark, [table.last_ingested_at for table in tables]
    )
    lower_bounds = [
        ts + timedelta(microseconds=1) for ts in last_ingest_times if ts is not None
    ]
    return max([datetime.now(UTC), *lower_bounds])
