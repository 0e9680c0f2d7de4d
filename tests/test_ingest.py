"""Tests for ingesting landing zone files into Bronze."""

from __future__ import annotations

import json
import os
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from skilltide.dataset import Dataset
from skilltide.feeds import ARBEITNOW, REMOTEOK, get_feed_by_name
from skilltide.queries import bronze
from skilltide.sources.bronze import BronzeTable
from skilltide.sources.landing import LandingZone
from skilltide.streaming.ingest import ingest
from skilltide.streaming.replay import simulate_ingest_failure, restore_in_waves
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.plain import to_bronze_string, parsed
from tests.support.tables import day, make_landed_file, read_rows, write_dataset


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def table(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path / "bronze"), REMOTEOK)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes records to a JSON Lines file in the landing zone."""

    def write_file(day_offset, *records, name="part-0.jsonl"):
        path = (
            tmp_path
            / f"landing/source=remoteok/ingestion_date={day(day_offset)}/{name}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(json.dumps(record) + "\n" for record in records))
        return path

    return write_file


def keys(table):
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (bronze.bronze_ingest_remoteok, REMOTEOK),
        (bronze.bronze_ingest_arbeitnow, ARBEITNOW),
    ],
)
def test_ingests_each_non_blank_line_with_string_fields(
    spark, request, tables, query, feed
):
    data_dir = request.getfixturevalue(tables)

    field_names = (*feed.fields, "_source", "_ingested_at")
    expected = []
    for row in read_rows(data_dir, "landing_lines"):
        if row["source"] == feed.name and row["line"].strip():
            record = parsed(row["line"])
            fields, corrupt_record = (
                (record, None) if isinstance(record, dict) else ({}, row["line"])
            )
            values = (to_bronze_string(fields.get(name)) for name in field_names)
            expected.append(
                (*values, corrupt_record, row["ingestion_date"], row["file_name"])
            )
    assert collect_sorted_rows(query(spark, data_dir)) == sort_rows(expected)


def test_rejects_unknown_feed():
    with pytest.raises(ValueError, match="unknown feed"):
        get_feed_by_name("RemoteOK")


def test_ingests_each_file_exactly_once_regardless_of_age(landing, table, deliver):
    assert ingest(landing, table) == 0
    deliver(40, {"id": "new"})
    assert ingest(landing, table) == 1
    assert ingest(landing, table) == 1

    os.utime(deliver(1, {"id": "old"}), (0, 0))

    assert ingest(landing, table) == 2
    assert keys(table) == ["new", "old"]


def test_schema_evolution_adds_columns_with_nulls_for_existing_rows(
    landing, table, deliver
):
    deliver(1, {"id": 1, "gone": "soon"})
    ingest(landing, table)
    deliver(2, {"id": 2, "benefits": ["fruit"], "never": None})

    ingest(landing, table)

    rows = table.read().select("id", "gone", "benefits", "never").collect()
    assert sorted(rows) == [("1", "soon", None, None), ("2", None, '["fruit"]', None)]


def test_preserves_fields_with_special_or_colliding_names(landing, table, deliver):
    names = [
        "id",
        "ID",
        "a.b",
        "a b",
        "a`b",
        "",
        "line",
        "values",
        "broken",
        "ingestion_date",
    ]
    names += ["_version", "_corrupt_record"]
    deliver(1, {name: f"value of {name}" for name in names})

    ingest(landing, table)

    row = table.read().first()
    columns = table.field_columns()
    assert {name: row[columns[name]] for name in names} == {
        n: f"value of {n}" for n in names
    }
    assert (row.id, row.ingestion_date) == ("value of id", day(1))


def test_wide_record_does_not_drop_new_fields_from_other_records(spark, tmp_path):
    wide_record = {f"field {i}": 1 for i in range(5_001)}
    lines = make_landed_file(
        "remoteok", 1, "x", [{"id": "a", "benefits": "fruit"}, wide_record, "no object"]
    )

    fields_df = bronze.bronze_schema_evolution(
        spark, write_dataset(tmp_path, landing_lines=lines)
    )

    assert sorted(fields_df.collect()) == [
        ("remoteok", field, 1, 2, day(1))
        for field in sorted(["id", "benefits", *wide_record])
    ]


def test_exceeding_field_limit_fails_before_commit(
    landing, table, deliver, monkeypatch
):
    monkeypatch.setattr("skilltide.sources.bronze.MAX_FIELDS", 3)
    deliver(1, dict.fromkeys("abcdef"))

    with pytest.raises(Exception, match="over 3 columns"):
        ingest(landing, table)
    assert table.last_batch is None


def test_ingest_does_not_read_previously_ingested_rows(landing, table, deliver):
    deliver(1, {"id": "a"}, "no object")
    ingest(landing, table)
    for parquet_file in Path(table.path).rglob("*.parquet"):
        parquet_file.write_text("deliberately corrupted for the test")
    deliver(2, {"id": "b"})

    assert ingest(landing, table) == 3


def test_retry_after_post_write_failure_is_idempotent(landing, table, deliver):
    deliver(1, {"id": "a"}, {"id": "a"})
    assert simulate_ingest_failure(landing, table)
    deliver(2, {"id": "b"})

    ingest(landing, table)

    assert keys(table) == ["a", "a", "b"]


def test_uncommitted_batch_is_not_visible_and_is_overwritten_on_retry(
    landing, table, deliver, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    deliver(1, {"id": "a"})
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage went away"
    ):
        patch.setattr("skilltide.sources.files.Files.create_text", raise_storage_error)
        ingest(landing, table)
    assert keys(table) == []
    with pytest.raises(RuntimeError, match="has not finished"):
        table.stream_sightings()

    ingest(landing, table)

    assert keys(table) == ["a"]


def test_rejects_table_copied_without_checkpoint(
    spark, landing, table, deliver, tmp_path
):
    deliver(1, {"id": "a"})
    ingest(landing, table)
    shutil.copytree(
        table.path, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )

    with pytest.raises(FileNotFoundError, match="checkpoint"):
        ingest(landing, BronzeTable(spark, str(tmp_path / "copy"), REMOTEOK))


def test_ingest_timestamp_is_constant_within_run_and_increases_across_runs(
    landing, table, deliver
):
    future_timestamp = datetime(2999, 1, 1, tzinfo=UTC)
    deliver(1, {"id": "a"})
    ingest(landing, table, future_timestamp)
    paths = [deliver(2, {"id": "b"}), deliver(3, {"id": "c"})]

    ingest(landing, table, max_files_per_batch=1)

    first, second, third = collect_sorted_rows(
        table.read().select("id", "_bronze_ingested_at", "_source_file")
    )
    assert table.last_batch == 2
    assert future_timestamp == first[1] < second[1] == third[1]
    assert second[2].endswith(str(paths[0])) and third[2].endswith(str(paths[1]))


@pytest.mark.parametrize(
    ("arrivals", "waves"),
    [([5, 5, 5, 5], 3), ([9, 1, 1, 1, 1, 4], 3), ([2, 1], 2), ([1], 1)],
)
def test_restores_files_in_batches_by_arrival_order(
    spark, tmp_path, landing, arrivals, waves
):
    file_names = [f"{arrival}-{i}" for i, arrival in enumerate(arrivals)]
    lines = [
        line
        for name, arrival in zip(file_names, arrivals)
        for line in make_landed_file("remoteok", 0, name, ["{}"], arrival)
    ]
    archive_df = Dataset(spark, write_dataset(tmp_path, landing_lines=lines)).table(
        "landing_lines"
    )

    snapshots = [
        sorted(path.name for path in tmp_path.glob("landing/*/*/*"))
        for _ in restore_in_waves(archive_df, landing)
    ]

    assert len({len(files) for files in snapshots} - {0}) == len(snapshots) == waves
    assert all(files == sorted(file_names)[: len(files)] for files in snapshots)
    assert snapshots[-1] == sorted(file_names)
