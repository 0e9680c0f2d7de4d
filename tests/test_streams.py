"""Tests for streaming jobs: out-of-order data, restarts and replayed micro-batches."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from skilltide.dataset import SCHEMAS, Dataset
from skilltide.feeds import ARBEITNOW, FEEDS, REMOTEOK
from skilltide.plans.warehouse import Warehouse
from skilltide.rules import SkillDictionary
from skilltide.sources.landing import LandingZone
from skilltide.streaming.demand import DemandTracker
from skilltide.streaming.monitors import OverlapMonitor, VolumeMonitor
from skilltide.streaming.postings import ExpiryTracker, PostingTracker
from skilltide.streaming.records import enrich_landed_lines
from tests.support.awkward import DRAFT_SKILL_RULES
from tests.support.compare import (
    assert_same_result,
    collect_sorted_rows,
    reference_sql_result,
    reference_sql_rows,
)
from tests.support.tables import day, make_sighting, write_dataset

JOBS = {
    "stream_posting_state": lambda spark, job_dir, rules: PostingTracker(
        spark, job_dir
    ),
    "stream_skill_demand": DemandTracker,
    "stream_posting_expiry": lambda spark, job_dir, rules: ExpiryTracker(
        spark, job_dir
    ),
    "stream_sliding_volume": lambda spark, job_dir, rules: VolumeMonitor(
        spark, job_dir
    ),
    "stream_cross_feed_overlap": lambda spark, job_dir, rules: OverlapMonitor(
        spark, job_dir
    ),
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends sightings to a Parquet source and returns it as a stream."""

    def append(sightings_df):
        sightings_df.write.mode("append").parquet(str(tmp_path / "stream"))
        return spark.readStream.schema(sightings_df.schema).parquet(
            str(tmp_path / "stream")
        )

    return append


@pytest.fixture
def sightings(spark, tmp_path_factory):
    def build(**bronze_tables):
        return Dataset(
            spark, write_dataset(tmp_path_factory.mktemp("rows"), **bronze_tables)
        ).sightings()

    return build


def inject_failure_before_commit(job):
    """Patch a job to fail after writing a micro-batch but before committing it to the checkpoint."""
    original_store = job._store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("cluster went away")

    job._store = store_and_fail
    return job


def test_demand_is_retracted_when_earlier_sighting_arrives_late(
    spark, rules, tmp_path, arrive, sightings
):
    def process_sighting(day_offset, title, description):
        row = make_sighting(
            REMOTEOK, "1", day_offset, title=title, description=description
        )
        tracker.catch_up(arrive(sightings(bronze_remoteok=[row])))
        return tracker.read().collect()

    tracker = DemandTracker(spark, str(tmp_path / "job"), rules)

    assert process_sighting(5, "Backend Developer", "Rust") == [
        ("backend", "Rust", "language", 1)
    ]
    assert process_sighting(6, "Data Engineer", "Git") == [
        ("backend", "Rust", "language", 1)
    ]
    assert process_sighting(4, "Data Analyst", "SQL") == [
        ("data analyst", "SQL", "language", 1)
    ]


@pytest.mark.parametrize("name", ["stream_posting_state", "stream_skill_demand"])
def test_stored_descriptions_are_deduplicated(
    spark, rules, tmp_path, arrive, sightings, name
):
    job = JOBS[name](spark, str(tmp_path / "job"), rules)

    for day_offset, text in [
        (5, "Rust"),
        (6, "Rust"),
        (5, "Rust"),
        (4, "Rust"),
        (4, "SQL"),
        (4, "Git"),
    ]:
        row = make_sighting(REMOTEOK, "1", day_offset, description=text)
        job.catch_up(arrive(sightings(bronze_remoteok=[row])))

    files = (pq.ParquetFile(path) for path in (tmp_path / "job").rglob("*.parquet"))
    descriptions = [
        row.get("description") for file in files for row in file.read().to_pylist()
    ]
    assert sorted(filter(None, descriptions)) == ["Git", "Rust"]
    assert not (tmp_path / "job/checkpoint/state").exists()
    assert "Git" in tuple(job.read().first())


def test_demand_tracker_rejects_restart_with_changed_rules(
    spark, rules, tmp_path, arrive, sightings
):
    stream_df = arrive(sightings(bronze_remoteok=[make_sighting(REMOTEOK, "1", 0)]))
    DemandTracker(spark, str(tmp_path / "job"), rules).catch_up(stream_df)
    revised_rules = rules.revised_by(SkillDictionary.of(DRAFT_SKILL_RULES))

    with pytest.raises(ValueError, match="other rules"):
        DemandTracker(spark, str(tmp_path / "job"), revised_rules).catch_up(stream_df)


def test_expiry_uses_per_feed_event_time_and_is_retracted_by_late_data(
    spark, tmp_path, arrive, sightings
):
    def process_sightings(feed, **day_offsets):
        rows = [
            make_sighting(feed, key, day_offset)
            for key, day_offset in day_offsets.items()
        ]
        tracker.catch_up(arrive(sightings(**{f"bronze_{feed.name}": rows})))
        return tracker.read().drop("source").collect()

    tracker = ExpiryTracker(spark, str(tmp_path / "job"))

    assert process_sightings(REMOTEOK, quiet=0, busy=3) == []
    assert process_sightings(ARBEITNOW, elsewhere=50) == []
    assert process_sightings(REMOTEOK, busy=4) == [("quiet", day(0), day(4), 1)]
    assert process_sightings(REMOTEOK, quiet=2) == []


def test_landed_lines_are_enriched_exactly_once_across_restarts(
    spark, awkward_dir, rules, tmp_path
):
    lines_df = Dataset(spark, awkward_dir).table("landing_lines")
    input_dir = str(tmp_path / "inbox")

    for batch_filter in ("line_no < 5", "line_no >= 5", "false"):
        lines_df.filter(batch_filter).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(SCHEMAS["landing_lines"]).parquet(input_dir)
        enriched_df = enrich_landed_lines(stream_df, str(tmp_path / "job"), rules)

    assert_same_result(
        enriched_df, reference_sql_result("stream_enrich_landing", awkward_dir)
    )


def test_job_processes_warehouse_history_then_new_ingests(
    spark, awkward_dir, rules, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for feed in FEEDS:
        warehouse.bronze(feed).adopt(dataset.bronze_path(feed))
    landing = LandingZone(spark, tmp_path / "landing")
    landing.restore(dataset.table("landing_lines"))
    tracker = DemandTracker(spark, str(tmp_path / "job"), rules)

    tracker.catch_up(warehouse.stream_sightings())
    warehouse.ingest(landing)
    tracker.catch_up(warehouse.stream_sightings())

    assert set(collect_sorted_rows(tracker.read())) == {
        (row["label"], row["skill"], row["category"], row["n"])
        for row in reference_sql_rows("daily_refresh", awkward_dir)
        if row["gold_table"] == "skill_demand_by_domain"
    }
