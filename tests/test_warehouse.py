"""Warehouse layer tests: idempotency, failure recovery, and incremental vs. full loads."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull

from skilltide.dataset import Dataset
from skilltide.feeds import FEEDS, REMOTEOK, Feed
from skilltide.plans.gold import Gold
from skilltide.plans.silver import PROCESSED_AT, WEEK, Silver
from skilltide.plans.warehouse import Warehouse
from skilltide.queries import warehouse as jobs
from skilltide.rules import SkillDictionary
from skilltide.sources.bronze import SOURCE_FILE, BronzeTable
from skilltide.sources.files import Files
from skilltide.sources.landing import LandingZone
from skilltide.sources.tables import Table
from tests.support.compare import (
    assert_same_result,
    collect_sorted_rows,
    reference_sql_result,
    reference_sql_rows,
)
from tests.support.tables import (
    day,
    make_landed_file,
    read_rows,
    make_sighting,
    write_dataset,
)


@pytest.fixture(scope="module")
def dataset(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture(scope="module")
def landing(spark, dataset, tmp_path_factory):
    zone = LandingZone(spark, tmp_path_factory.mktemp("landing"))
    zone.restore(dataset.table("landing_lines"))
    return zone


@pytest.fixture
def warehouse(spark, dataset, tmp_path):
    """Return a warehouse with historical data in Bronze and no Silver or Gold tables."""
    new_warehouse = Warehouse(spark, tmp_path / "warehouse")
    for feed in FEEDS:
        new_warehouse.bronze(feed).adopt(dataset.bronze_path(feed))
    return new_warehouse


@pytest.fixture
def failing_to_finish(monkeypatch):
    """Return a context manager that fails writes under a given folder just before they commit."""
    create_text = Files.create_text

    @contextmanager
    def inject_commit_failure(folder_name):
        def create_or_fail(files, path, text):
            if f"/{folder_name}/" in path:
                raise OSError("storage went away")
            create_text(files, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="storage went away"
        ):
            patch.setattr(Files, "create_text", create_or_fail)
            yield

    return inject_commit_failure


def contents(silver: Silver):
    postings_df = silver.cleaned_postings().drop(PROCESSED_AT)
    return (
        collect_sorted_rows(postings_df),
        collect_sorted_rows(silver.posting_skills()),
        collect_sorted_rows(silver.skill_dictionary()),
    )


def collect_warehouse_rows(warehouse: Warehouse):
    table_dfs = (
        warehouse.spark.read.parquet(table.path) for table in warehouse.silver.tables
    )
    return tuple(collect_sorted_rows(df.drop(PROCESSED_AT, WEEK)) for df in table_dfs)


def assert_gold_matches_sql(gold: Gold, query_name: str, dataset: Dataset):
    assert_same_result(
        gold.read().drop("taxonomy"), reference_sql_result(query_name, dataset.folder)
    )


def test_refresh_returns_row_counts_and_is_idempotent(warehouse, landing, dataset):
    counts = warehouse.refresh(landing, dataset.rules)

    assert counts == {name: df.count() for (_, name), df in warehouse.tables().items()}
    assert len(counts) == 9
    assert warehouse.silver.cleaned_postings().filter(isnull(PROCESSED_AT)).isEmpty()
    assert warehouse.refresh(landing, dataset.rules) == counts
    assert warehouse.update(landing, dataset.rules).items() <= counts.items()
    assert (
        warehouse.silver.revision == 2
    ), "an update without new files leaves Silver alone"
    assert_gold_matches_sql(warehouse.gold, "daily_refresh", dataset)


def test_failed_stage_blocks_downstream_stages_until_retried(
    warehouse, landing, dataset, failing_to_finish
):
    with failing_to_finish("arbeitnow"):
        warehouse.refresh(landing, dataset.rules)
    assert not warehouse.silver.is_built

    with failing_to_finish("posting_skills"):
        warehouse.refresh(landing, dataset.rules)
    with pytest.raises(FileNotFoundError):
        warehouse.gold.read()
    with pytest.raises(RuntimeError, match="before a rebuild has finished"):
        warehouse.silver.merge(dataset.sightings())

    counts = warehouse.update(landing, dataset.rules)

    landed_counts = reference_sql_result("bronze_restart_recovery", dataset.folder)[
        "row_count"
    ].to_pylist()
    ingested_count = (
        sum(counts[f"bronze_{feed.name}"] for feed in FEEDS)
        - dataset.sightings().count()
    )
    assert ingested_count == sum(landed_counts)
    assert_gold_matches_sql(warehouse.gold, "daily_refresh", dataset)


def test_update_recovers_from_failure_at_each_step(
    warehouse, landing, dataset, failing_to_finish
):
    warehouse.rebuild_silver(dataset.rules)
    warehouse.gold.rebuild(warehouse.silver)
    initial_rows = contents(warehouse.silver)

    with failing_to_finish("ledger"):
        warehouse.update(landing, dataset.rules)
    assert contents(warehouse.silver) == initial_rows
    downstream_steps = (
        "changes",
        "skill_dictionary",
        "published",
        "progress",
        "counts",
        "domain_summary",
    )
    for step in downstream_steps:
        with failing_to_finish(step):
            warehouse.update(landing, dataset.rules)
    warehouse.update(landing, dataset.rules)

    assert_gold_matches_sql(warehouse.gold, "daily_refresh", dataset)
    updated_rows = contents(warehouse.silver)
    assert collect_warehouse_rows(warehouse) == updated_rows
    warehouse.rebuild_silver(dataset.rules)
    assert updated_rows == contents(warehouse.silver) != initial_rows


def test_merge_breaks_timestamp_ties_by_content(spark, rules, tmp_path):
    def make_sightings_df(name, **titles):
        rows = [
            make_sighting(REMOTEOK, job_id, 0, title=title)
            for job_id, title in titles.items()
        ]
        return Dataset(
            spark, write_dataset(tmp_path / name, bronze_remoteok=rows)
        ).sightings()

    silver = Silver(spark, str(tmp_path / "silver"))
    silver.rebuild(
        make_sightings_df("base", kept="Java", ousted="Java", emptied="Java"), rules
    )

    silver.merge(make_sightings_df("more", kept="Rust", ousted="Git", emptied=None))

    assert collect_sorted_rows(silver.posting_skills().drop("source")) == [
        ("kept", "Java"),
        ("ousted", "Git"),
    ]


def test_late_arriving_merge_reads_only_affected_week_partitions(
    spark, rules, tmp_path
):
    def make_sightings_df(name, *rows):
        rows = [
            make_sighting(REMOTEOK, job_id, day_offset, title=title)
            for job_id, day_offset, title in rows
        ]
        return Dataset(
            spark, write_dataset(tmp_path / name, bronze_remoteok=rows)
        ).sightings()

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.silver.rebuild(
        make_sightings_df("base", ("a", 0, "Git"), ("b", 14, "SQL")), rules
    )
    (unaffected_file,) = Path(warehouse.folder).glob(
        f"silver/cleaned_postings/*{day(0)}/*.parquet"
    )
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_text(
        "deliberately corrupted for the test: reading this would fail"
    )

    warehouse.silver.merge(make_sightings_df("late", ("b", 7, "Rust")))

    assert unaffected_file.exists()
    unaffected_file.write_bytes(original_bytes)
    postings, posting_skills, _ = collect_warehouse_rows(warehouse)
    assert [(row[1], *row[11:14]) for row in postings] == [
        ("a", day(0), day(0), 1),
        ("b", day(7), day(14), 2),
    ]
    assert posting_skills == [("remoteok", "a", "Git"), ("remoteok", "b", "Rust")]


def test_merge_interrupted_during_partition_overwrite_is_atomic_and_resumable(
    warehouse, dataset, monkeypatch
):
    def truncate_partitions_and_fail(table, df, weeks):
        replace_partitions(table, df.limit(0), weeks)
        raise OSError("storage went away")

    replace_partitions = Table.replace_partitions
    silver = warehouse.silver
    warehouse.rebuild_silver(dataset.rules)
    expected_rows = contents(silver)
    silver.rebuild(
        dataset.sightings().filter("day(ingestion_date) > 15"), dataset.rules
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", truncate_partitions_and_fail)
        silver.merge(dataset.sightings())
    assert contents(silver) == expected_rows != collect_warehouse_rows(warehouse)

    assert silver.merge(dataset.sightings()).isEmpty()

    assert collect_warehouse_rows(warehouse) == expected_rows


def test_backfill_matches_rebuild_with_revised_rules(
    spark, warehouse, dataset, tmp_path
):
    revised_rules = dataset.rules.revised_by(dataset.skill_drafts)
    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    rebuilt.silver.rebuild(dataset.sightings(), revised_rules)
    rebuilt.gold.rebuild(rebuilt.silver)
    warehouse.rebuild_silver(dataset.rules)
    warehouse.gold.rebuild(warehouse.silver)

    assert not warehouse.silver.backfill(revised_rules).isEmpty()
    assert warehouse.silver.backfill(revised_rules).isEmpty()
    warehouse.gold.update(warehouse.silver)

    assert contents(warehouse.silver) == contents(rebuilt.silver)
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        rebuilt.gold.read()
    )


def test_update_with_revised_rules_matches_full_refresh(warehouse, landing, dataset):
    retained_skills = [rule for rule in dataset.skills if rule.skill != "Kafka"]
    revised_rules = replace(
        dataset.rules,
        skills=SkillDictionary.of([*retained_skills, *dataset.skill_drafts]),
    )
    warehouse.rebuild_silver(dataset.rules)
    warehouse.gold.rebuild(warehouse.silver)
    assert warehouse.silver.rules == dataset.rules

    warehouse.update(landing, revised_rules)

    assert warehouse.silver.rules == revised_rules
    updated_rows = contents(warehouse.silver), collect_sorted_rows(
        warehouse.gold.read()
    )
    warehouse.refresh(landing, revised_rules)
    assert updated_rows == (
        contents(warehouse.silver),
        collect_sorted_rows(warehouse.gold.read()),
    )


def test_gold_retains_skill_missing_from_dictionary(spark, warehouse, dataset):
    warehouse.rebuild_silver(dataset.rules)
    dictionary_df = dataset.skills.to_table(spark).filter("skill != 'Python'")
    Table(spark, f"{warehouse.folder}/silver/skill_dictionary").replace(dictionary_df)

    warehouse.gold.rebuild(warehouse.silver)

    uncategorized_df = warehouse.gold.read().filter(
        "skill IS NOT NULL AND category IS NULL"
    )
    assert {row.skill for row in uncategorized_df.collect()} == {"Python"}


def test_withdraw_recovers_from_failures_and_matches_rebuild_without_withdrawn_files(
    spark, warehouse, landing, dataset, failing_to_finish, tmp_path
):
    warehouse.refresh(landing, dataset.rules)
    warehouse.publish("withdrawal_")
    table = warehouse.bronze(REMOTEOK)
    is_withdrawn = col(SOURCE_FILE).rlike(f"late.jsonl|{day(1)}|{day(8)}")
    withdrawn_rows, retained_rows = (
        collect_sorted_rows(table.read().filter(condition))
        for condition in (is_withdrawn, ~is_withdrawn)
    )
    files = (
        table.read()
        .filter(is_withdrawn)
        .selectExpr("'remoteok' AS source", SOURCE_FILE)
        .collect()
    )
    files = spark.createDataFrame(files)

    for step in ("withdrawn_files", "batches", "changes"):
        with failing_to_finish(step):
            warehouse.withdraw(files)
    assert {"deleted", "replaced"} <= {
        row.change for row in warehouse.withdraw(files).collect()
    }
    assert {row.change for row in warehouse.withdraw(files).collect()} == {"unchanged"}

    assert warehouse.update(landing, dataset.rules)[table.name] == len(retained_rows)
    assert collect_sorted_rows(table.quarantined()) == withdrawn_rows
    assert (
        collect_sorted_rows(
            spark.newSession().table("withdrawal_bronze.remoteok_postings")
        )
        == retained_rows
    )
    assert spark.read.parquet(table.batches_path).filter(is_withdrawn).isEmpty()
    rebuilt = Warehouse(spark, tmp_path / "rebuilt")
    rebuilt.silver.rebuild(warehouse.sightings(), dataset.rules)
    rebuilt.update_gold()
    assert collect_warehouse_rows(warehouse) == contents(rebuilt.silver)
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        rebuilt.gold.read()
    )


def test_onboarded_feed_is_included_in_subsequent_runs(spark, rules, tmp_path):
    def write_landing_files(name, *records):
        lines = make_landed_file("third", 1, name, records)
        lines += make_landed_file("remoteok", 1, "waiting", [{"id": 1}])
        folder = write_dataset(tmp_path / name, landing_lines=lines)
        landing.restore(Dataset(spark, folder).table("landing_lines"))

    feed = Feed("third", key="job.no", title="Role", tags="labels")
    warehouse = Warehouse(spark, tmp_path / "house")
    landing = LandingZone(spark, tmp_path / "zone")
    warehouse.refresh(landing, rules)
    write_landing_files(
        "first",
        {"job.no": 1, "Role": "Backend", "labels": ["git"], "remote": True},
        "broken",
    )

    for _ in range(2):
        assert warehouse.onboard(feed, landing)["bronze_third"] == 2
    postings_df = warehouse.silver.cleaned_postings().select(
        "source", "job_id", "remote", "domain"
    )
    assert postings_df.collect() == [("third", "1", None, "backend")]

    write_landing_files("second", {"job.no": 2})
    counts = Warehouse(spark, warehouse.folder).refresh(landing, rules)
    assert (
        counts.items()
        >= {"bronze_third": 3, "cleaned_postings": 3, "posting_skills": 1}.items()
    )
    with pytest.raises(ValueError, match="another mapping"):
        warehouse.onboard(replace(feed, title="name"), landing)


def test_published_tables_include_updated_rows_and_new_columns(spark, dataset):
    profile = jobs.publish_catalog(spark, dataset.folder).collect()

    column_stats = {(row.table_name, row.column_name): row[3:] for row in profile}
    assert len({row[:2] for row in profile}) == 9
    for feed in FEEDS:
        historical_rows = read_rows(dataset.folder, f"bronze_{feed.name}")
        landed_stats = reference_sql_rows("bronze_schema_evolution", dataset.folder)
        landed_stats = {
            row["field"]: row for row in landed_stats if row["source"] == feed.name
        }
        table_name = f"{feed.name}_postings"
        assert {column for table, column in column_stats if table == table_name} == {
            *historical_rows[0],
            *landed_stats,
        }
        for field, field_stats in landed_stats.items():
            assert column_stats[table_name, field] == (
                len(historical_rows)
                + field_stats["filled_rows"]
                + field_stats["null_rows"],
                sum(row.get(field) is not None for row in historical_rows)
                + field_stats["filled_rows"],
            )
    gold_rows = reference_sql_rows("daily_refresh", dataset.folder)
    posting_counts = [
        row["n"] for row in gold_rows if row["gold_table"] == "domain_summary"
    ]
    assert column_stats["domain_summary", "posting_count"] == (len(posting_counts),) * 2
    assert column_stats["cleaned_postings", PROCESSED_AT] == (sum(posting_counts),) * 2
    assert sum(row.layer == "silver" for row in profile) == 17 + 3 + 2


def test_publish_does_not_overwrite_managed_table_with_same_name(
    spark, warehouse, landing, dataset, tmp_path
):
    spark.sql(f"CREATE DATABASE taken_gold LOCATION '{tmp_path}/taken'")
    spark.range(3).write.saveAsTable("taken_gold.domain_summary")
    warehouse.refresh(landing, dataset.rules)

    with pytest.raises(ValueError, match="not a table that was published"):
        warehouse.publish("taken_")
    assert spark.table("taken_gold.domain_summary").count() == 3


def test_serve_stored_gold_reflects_edited_counts(spark, dataset, tmp_path):
    warehouse_without_bronze = Warehouse(spark, tmp_path)
    warehouse_without_bronze.silver.rebuild(dataset.sightings(), dataset.rules)
    warehouse_without_bronze.update_gold()
    edited_df = spark.sql("SELECT 'mobile' AS domain, 777L AS posting_count")
    edited_df.write.mode("overwrite").parquet(f"{tmp_path}/gold/domain_summary")

    served_df = jobs.serve_stored_gold(spark, str(tmp_path)).filter(
        "result_set = 'domain_summary'"
    )

    assert served_df.collect() == [("domain_summary", "mobile", None, 777)]


def test_bronze_adopt_rejects_different_history_path(spark, tmp_path):
    table = BronzeTable(spark, str(tmp_path), FEEDS[0])
    table.adopt("somewhere")
    table.adopt("somewhere")

    with pytest.raises(ValueError, match="already starts with"):
        table.adopt("elsewhere")
