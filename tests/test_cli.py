"""End-to-end CLI tests that run the daily pipeline as a scheduler would."""

from __future__ import annotations

import json
import re

import pytest

from skilltide.cli import main
from skilltide.queries import discover_queries
from tests.support.compare import (
    assert_same_result,
    reference_sql_result,
    reference_sql_rows,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def published(output_dir):
    (path,) = output_dir.glob("*.json")
    return [json.loads(line) for line in path.read_text("utf-8").splitlines()]


def test_pipeline_builds_dashboard_files_from_saved_responses(
    run, awkward_dir, tmp_path
):
    landing_args = "--landing", tmp_path / "landing"
    warehouse_args = "--warehouse", tmp_path / "warehouse"
    response_args = "--responses", f"{awkward_dir}/feed_responses.parquet"

    landed = json.loads(run("land", *response_args, *landing_args))
    ingested = json.loads(
        run("ingest", "--feed", "remoteok", *landing_args, *warehouse_args)
    )
    run("silver", *warehouse_args)
    run("gold", *warehouse_args)
    updated = json.loads(
        run("update", *landing_args, *warehouse_args, "--rules", awkward_dir)
    )
    run("backfill", *warehouse_args)
    run("report", *warehouse_args, "--site", tmp_path / "site")
    refreshed = json.loads(run("refresh", *landing_args, *warehouse_args))

    assert landed["total"] == len(reference_sql_rows("tag_provenance", awkward_dir))
    assert ingested == {"bronze_remoteok": landed["remoteok"]}
    assert updated["bronze_arbeitnow"] == landed["arbeitnow"]
    assert updated.items() <= refreshed.items()
    (headline,) = published(tmp_path / "site/headline")
    assert headline["total_postings"] == refreshed["cleaned_postings"]
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d UTC", headline["generated_at"])
    assert len(published(tmp_path / "site/panels")) == 6 + headline["field_count"]
    sql_output = run(
        "sql", "SELECT sum(mention_count) FROM skill_demand_by_domain", *warehouse_args
    )
    assert f" {refreshed['posting_skills']}|" in sql_output


def test_onboards_publishes_and_withdraws_feed(spark, run, tmp_path):
    path_args = "--landing", tmp_path / "landing", "--warehouse", tmp_path / "warehouse"
    landing_file = tmp_path / "landing/source=third/ingestion_date=2025-01-06/x.jsonl"
    landing_file.parent.mkdir(parents=True)
    landing_file.write_text('{"no": 1}')
    run("refresh", *path_args)
    run("publish", *path_args[2:], "--prefix", "shell_")

    run("onboard", *path_args, "--mapping", '{"name": "third", "key": "no"}')
    (row,) = spark.table("shell_bronze.third_postings").collect()
    (tmp_path / "files.csv").write_text(f"third,{row._source_file}")
    changes = run("withdraw", *path_args[2:], "--files", tmp_path / "files.csv")

    assert json.loads(changes) == {"deleted": 1}
    assert spark.table("shell_silver.cleaned_postings").isEmpty()


def test_query_command_writes_full_result(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "listing_spells",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "spells",
    )

    output_df = spark.read.parquet(str(tmp_path / "spells"))
    assert_same_result(output_df, reference_sql_result("listing_spells", awkward_dir))


def test_list_command_shows_every_query_with_summary(run):
    summaries = dict(line.split(": ", 1) for line in run("list").splitlines())

    assert set(summaries) == set(discover_queries())
    assert all(summary.endswith(".") for summary in summaries.values())


def test_rejects_unknown_feed(run, tmp_path):
    with pytest.raises(SystemExit):
        run(
            "ingest",
            "--feed",
            "trialboard",
            "--landing",
            tmp_path,
            "--warehouse",
            tmp_path,
        )
