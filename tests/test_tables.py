"""Tests for table overwrites, upserts and deletes, and scratch table locations."""

from __future__ import annotations

import os
import subprocess
import sys
from random import Random

import pytest

from skilltide.sources import scratch, tables
from skilltide.sources.tables import KeyedTable, Table

ROW_SCHEMA = "key int, value string"


def test_replace_overwrites_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(spark.createDataFrame([(1, "a")], ROW_SCHEMA))

    table.replace(spark.range(2))

    assert sorted(table.read().collect()) == [(0,), (1,)]
    assert spark.read.parquet(table.path).columns == ["id"]


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")

    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


def test_reading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upserts_and_deletes_match_reference_dict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_OPEN_AMENDMENTS", 3)
    rng = Random(5)
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    table.amend(
        0, spark.createDataFrame([(key, "base") for key in range(6)], ROW_SCHEMA)
    )
    states = [{key: ["base"] for key in range(6)}]

    for version in range(1, 11):
        choices = [[], [f"{version}a"], [f"{version}a", f"{version}b"]]
        changes = {key: rng.choice(choices) for key in rng.sample(range(9), 3)}
        rows = [
            (key, value, False) for key, values in changes.items() for value in values
        ]
        rows += [(key, None, True) for key, values in changes.items() if not values]
        table.amend(
            version, spark.createDataFrame(rows, f"{ROW_SCHEMA}, _removed boolean")
        )
        states.append(states[-1] | changes)

    for version, state in enumerate(states):
        expected = sorted(
            (key, value) for key, values in state.items() for value in values
        )
        assert sorted(table.read_if_written(version).collect()) == expected
    filtered_rows = table.read_if_written(
        only=lambda df: df.filter("key < 4")
    ).collect()
    assert sorted(filtered_rows) == [row for row in expected if row[0] < 4]
    assert (
        len(list((tmp_path / "table/snapshots").iterdir())) == 2
    ), "snapshots must not pile up"


def test_retried_upsert_overwrites_previous_attempt(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"])
    table.amend(0, spark.createDataFrame([(1, "first try")], ROW_SCHEMA))

    table.amend(0, spark.createDataFrame([(2, "second try")], ROW_SCHEMA))

    assert table.read_if_written().collect() == [(2, "second try")]


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    (tmp_path / "not ours").write_text("")

    with scratch.temporary_folder(spark, "test") as scratch_dir:
        assert scratch_dir.startswith(str(tmp_path))
        assert len(list(tmp_path.iterdir())) == 2

    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "test")


def test_local_scratch_dir_is_removed_on_process_exit(tmp_path):
    script = (
        "from skilltide.sources import scratch; print(scratch._single_machine_root())"
    )
    env = os.environ | {
        "TMPDIR": str(tmp_path),
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    (tmp_path / "not ours").write_text("")

    scratch_root = subprocess.check_output(
        [sys.executable, "-c", script], env=env, text=True
    )

    assert scratch_root.startswith(f"file:{tmp_path}/skilltide-")
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]
