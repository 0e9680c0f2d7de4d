"""Performance regression tests for physical query plans and data skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from skilltide.analytics.lifecycle import build_content_versions
from skilltide.analytics.trends import build_weekly_demand_snapshots
from skilltide.dataset import Dataset
from skilltide.operators.joins import build_key_filter, with_group_totals
from skilltide.operators.normalize import INGESTION_DATE
from skilltide.plans.silver import Silver
from skilltide.queries import discover_queries, demand, history, postings
from tests.support.tables import day

REPORTS = [
    name
    for name, query in discover_queries().items()
    if query.__module__.endswith(("demand", "postings", "rule_audit", "offers"))
]
TOKENIZATION_MARKER = "AS _words#"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_postings_dim_shuffles_once_after_partial_aggregation(
    spark, awkward_dir, plan_of
):
    plan = plan_of(postings.postings_dim(spark, awkward_dir))

    assert extract_operators(plan).count("Exchange") == 1
    assert "partial_min" in plan
    assert "Window" not in extract_operators(plan)
    assert plan.count(TOKENIZATION_MARKER) == 1


@pytest.mark.parametrize(
    "query", [postings.postings_dim, postings.classify_broad_field]
)
def test_long_label_regexes_use_whole_stage_codegen(spark, awkward_dir, plan_of, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    plan_nodes = plan_of(query(session, awkward_dir)).split("\n\n")

    regex_nodes = [node for node in plan_nodes if "RLIKE(_title_text" in node]
    assert regex_nodes and all("[codegen id" in node for node in regex_nodes)


@pytest.mark.parametrize(
    "query",
    [postings.posting_recurrence, history.posting_flow_daily, history.listing_spells],
)
def test_date_reports_scan_only_key_and_date_columns(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))

    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:string,ingestion_date:date",
        "slug:string,ingestion_date:date",
    ]
    assert "IsNotNull(slug)" in plan


def test_warehouse_report_prunes_text_columns(spark, warehouse_dir, plan_of):
    plan = plan_of(history.skill_demand_weekly(spark, warehouse_dir))

    assert not re.search(r"ReadSchema: .*(title|description)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "top_five_skills_per_domain",
        "top_skills_by_field",
        "domain_summary",
        "skill_demand_by_broad_field",
        "serve_field_summary",
        "serve_domain_skills",
        "serve_skill_demand",
        "domain_display_order",
        "gold_order",
        "panel_series",
        "headline_metrics",
        "label_distribution",
        "gold_aggregate",
        "dashboard_panels",
    ],
)
def test_warehouse_serving_queries_read_only_gold_tables(spark, warehouse_dir, name):
    files = discover_queries()[name](spark, warehouse_dir).inputFiles()

    assert files and all(f"{warehouse_dir}/gold/" in path for path in files)


def test_posting_history_windows_do_not_shuffle_text_columns(
    spark, awkward_dir, rules, plan_of
):
    sightings_df = Dataset(spark, awkward_dir).sightings()

    for df in (
        build_content_versions(sightings_df),
        build_weekly_demand_snapshots(sightings_df, rules),
    ):
        exchange_pattern = r"Exchange\n(.*)\nArguments: hashpartitioning\(source#\d+, job_id#\d+, \d+\)"
        shuffle_inputs = re.findall(exchange_pattern, plan_of(df))
        assert shuffle_inputs and not re.search(
            "content|description", " ".join(shuffle_inputs)
        )


def test_top_skills_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    assert "WindowGroupLimit" in plan_of(
        demand.top_five_skills_per_domain(spark, awkward_dir)
    )


def test_key_filter_broadcasts_only_within_threshold(spark, plan_of):
    keys_df, df = spark.range(10), spark.range(100)

    assert build_key_filter(keys_df, ["id"], max_broadcast=10)(df).count() == 10
    assert "Broadcast" not in plan_of(
        build_key_filter(keys_df, ["id"], max_broadcast=9)(df)
    )


def test_large_weekly_silver_partition_is_written_by_multiple_tasks(
    spark, sample_dir, rules, tmp_path
):
    session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    sightings_df = Dataset(session, sample_dir).sightings()

    Silver(session, str(tmp_path)).rebuild(
        sightings_df.withColumn(INGESTION_DATE, lit(day(0))), rules
    )

    assert len(list(tmp_path.glob("cleaned_postings/*/*.parquet"))) >= 4


def test_group_totals_distribute_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS group"
    )

    totals_df = with_group_totals(
        skewed_df, "group", spread_by="id", size=(F.sum, lit(1))
    )

    hot_key_df = totals_df.withColumn("task", spark_partition_id()).filter("group = -1")
    partition_counts = hot_key_df.groupBy("task", "size").count().collect()
    assert {row.size for row in partition_counts} == {10_000}
    assert max(row["count"] for row in partition_counts) < 2_000
