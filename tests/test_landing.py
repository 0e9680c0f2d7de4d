"""Tests for landing raw feed responses, checked against a pure-Python reference implementation."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from skilltide.dataset import Dataset
from skilltide.feeds import ARBEITNOW, REMOTEOK
from skilltide.plans.quarantine import LINE_KEY, quarantine_lines
from skilltide.queries import feeds
from skilltide.sources.archive import restore_files
from skilltide.sources.bronze import SOURCE_FILE
from skilltide.sources.landing import LandingZone, file_name
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.plain import to_bronze_string, parsed
from tests.support.tables import (
    day,
    make_timestamp,
    make_landed_file,
    read_rows,
    make_response,
    write_dataset,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_feed_records(dataset_dir, feed):
    """Yield ``(response, element_no, record)`` for each record in a feed's responses."""
    rows = read_rows(dataset_dir, "feed_responses")
    responses = {
        (row["pull_id"], row["page"]): row for row in rows if row["source"] == feed.name
    }

    def get_page_elements(pull_id, page):
        body = parsed(responses.get((pull_id, page), {}).get("body"))
        if feed is ARBEITNOW:
            body = body.get("data") if isinstance(body, dict) else None
        return body if isinstance(body, list) else []

    for (pull_id, page), row in responses.items():
        is_reachable = 1 <= page <= 50 and all(
            get_page_elements(pull_id, n) for n in range(1, page)
        )
        if feed is REMOTEOK or is_reachable:
            for element_no, element in enumerate(
                get_page_elements(pull_id, page), start=1
            ):
                if isinstance(element, dict) and (feed is ARBEITNOW or "id" in element):
                    yield row, element_no, element


def to_canonical_json(record):
    return json.dumps(record, sort_keys=True)


@pytest.mark.parametrize(
    ("query", "feed"),
    [(feeds.unpack_array_feed, REMOTEOK), (feeds.unpack_paged_feed, ARBEITNOW)],
)
def test_unpack_preserves_records(spark, folder, query, feed):
    rows = query(spark, folder).collect()
    unpacked = [(*row[:-1], to_canonical_json(json.loads(row.record))) for row in rows]

    expected = [
        (
            row["pull_id"],
            row["page"],
            element_no,
            to_bronze_string(record.get(feed.key)),
            to_bronze_string(record.get(feed.title)),
            to_canonical_json(record),
        )
        for row, element_no, record in read_feed_records(folder, feed)
    ]
    assert expected and sort_rows(unpacked) == sort_rows(expected)


def test_landing_adds_ingestion_metadata_to_records(spark, folder):
    rows = feeds.land_feed_responses(spark, folder).collect()
    landed = [(*row[:-1], to_canonical_json(json.loads(row.line))) for row in rows]

    expected = []
    for feed in (REMOTEOK, ARBEITNOW):
        for row, _, record in read_feed_records(folder, feed):
            ingestion_date = row["pulled_at"].date()
            ingested_at = f"{row['pulled_at']:%Y-%m-%dT%H:%M:%SZ}"
            line = to_canonical_json(
                record | {"_source": feed.name, "_ingested_at": ingested_at}
            )
            expected.append(
                (
                    feed.name,
                    ingestion_date,
                    to_bronze_string(record.get(feed.key)),
                    ingested_at,
                    line,
                )
            )
    assert sort_rows(landed) == sort_rows(expected)


def test_landing_overwrites_only_affected_date_partitions(spark, tmp_path):
    def build_responses_df(name, keys_by_day):
        rows = [
            make_response(
                day_offset,
                "remoteok",
                1,
                [{"id": key} for key in keys],
                make_timestamp(day_offset),
            )
            for day_offset, keys in keys_by_day.items()
        ]
        dataset_dir = write_dataset(tmp_path / name, feed_responses=rows)
        return Dataset(spark, dataset_dir).table("feed_responses")

    landing = LandingZone(spark, tmp_path / "landing")
    landing.land(build_responses_df("first", {1: "ab", 2: "cde"}))

    counts = landing.land(build_responses_df("second", {2: "f", 3: "g"}))

    assert counts == {"remoteok": 2, "arbeitnow": 0, "total": 2}
    assert sorted(landing.sightings().select("job_id", "ingestion_date").collect()) == [
        ("a", day(1)),
        ("b", day(1)),
        ("f", day(2)),
        ("g", day(3)),
    ]


@pytest.fixture(params=[True, False], ids=["by Arrow", "by Hadoop"])
def either_storage(request, monkeypatch):
    monkeypatch.setattr(
        "skilltide.sources.archive._arrow_can_reach", lambda root: request.param
    )


def test_repeated_restore_does_not_duplicate_lines(
    spark, awkward_dir, tmp_path, either_storage
):
    archive_df = Dataset(spark, awkward_dir).table("landing_lines")
    landing = LandingZone(spark, tmp_path)
    landing.restore(archive_df.filter("file_name = 'x'"))

    landing.restore(archive_df)

    restored_df = landing.lines(REMOTEOK).select(
        "ingestion_date", file_name(col(SOURCE_FILE)), "line"
    )
    expected_df = archive_df.filter("source = 'remoteok'").select(
        "ingestion_date", "file_name", "line"
    )
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(expected_df)


def test_restore_preserves_file_contents_and_mtime(spark, awkward_dir, tmp_path):
    archive_df = Dataset(spark, awkward_dir).table("landing_lines")
    LandingZone(spark, tmp_path).restore(archive_df.filter("source = 'remoteok'"))

    written_count = LandingZone(spark, tmp_path).restore(archive_df)

    expected_files = {}
    for row in sorted(
        read_rows(awkward_dir, "landing_lines"), key=lambda row: row["line_no"]
    ):
        path = Path(
            "source={source}/ingestion_date={ingestion_date}/{file_name}".format(**row)
        )
        expected_files[path] = expected_files.get(path, "") + row["line"] + "\n"
        assert (tmp_path / path).stat().st_mtime == row["modified_at"].timestamp()
    restored_paths = [
        path for path in tmp_path.rglob("*") if path.is_file() and path.suffix != ".crc"
    ]
    assert {
        path.relative_to(tmp_path): path.read_text("utf-8") for path in restored_paths
    } == expected_files
    assert written_count == len(expected_files)


def test_large_file_is_restored_in_chunks_and_read_as_one_file(
    spark, tmp_path, either_storage
):
    lines = make_landed_file("remoteok", 1, "long.jsonl", list("abcde"))
    archive_df = Dataset(spark, write_dataset(tmp_path, landing_lines=lines)).table(
        "landing_lines"
    )
    landing = LandingZone(spark, tmp_path / "landing")

    assert restore_files(archive_df, landing.folder, lines_per_piece=2) == 3

    restored_df = landing.lines(REMOTEOK).select(
        "line", "ingestion_date", file_name(col(SOURCE_FILE))
    )
    assert sorted(restored_df.collect()) == [
        (line, day(1), "long.jsonl") for line in "abcde"
    ]


def test_special_file_names_round_trip_without_path_traversal(
    spark, tmp_path, either_storage
):
    names = [
        "../../../out",
        "_x",
        ".x",
        "12:00",
        "plain.gz",
        "%41",
        "5%",
        "a b+c",
        "[a]*{b}?",
        "ü",
    ]
    lines = [
        line for name in names for line in make_landed_file("remoteok", 1, name, [name])
    ]
    archive_df = Dataset(spark, write_dataset(tmp_path, landing_lines=lines)).table(
        "landing_lines"
    )
    landing = LandingZone(spark, tmp_path / "landing")

    landing.restore(archive_df)

    restored_df = landing.lines(REMOTEOK).select("line", file_name(col(SOURCE_FILE)))
    assert sorted(restored_df.collect()) == [(name, name) for name in sorted(names)]
    assert not (tmp_path / "out").exists()


def test_union_of_accepted_and_quarantined_lines_equals_input(
    spark, awkward_dir, tmp_path
):
    lines_df = Dataset(spark, awkward_dir).table("landing_lines")

    rejected_df = quarantine_lines(lines_df, str(tmp_path))

    accepted_df = spark.read.parquet(str(tmp_path / "lines/verdict=accepted"))
    columns = (*LINE_KEY, "line")
    union_df = accepted_df.select(*columns).union(rejected_df.select(*columns))
    assert collect_sorted_rows(union_df) == collect_sorted_rows(
        lines_df.select(*columns)
    )
    reasons = Counter(row.reason for row in rejected_df.collect())
    assert set(reasons) == {"unknown_feed", "blank", "malformed", "no_key"}
