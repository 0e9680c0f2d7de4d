"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import floor, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from skilltide.analytics.estimates import (
    build_daily_posting_sketches,
    estimate_distinct_postings,
    estimate_frequent_tags,
)
from skilltide.queries import estimates
from tests.support.compare import reference_sql_rows
from tests.support.plain import normalize_text


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def keyed_sightings(data_dir):
    return [
        row
        for row in reference_sql_rows("union_feeds", data_dir)
        if row["job_id"] is not None
    ]


def approx_group_sizes(groups):
    return {
        key: pytest.approx(len(members), rel=0.05, abs=2)
        for key, members in groups.items()
    }


def test_distinct_postings_within_error_bound(spark, folder):
    rows = keyed_sightings(folder)
    first_date_by_source = {
        row["source"]: row["ingestion_date"] for row in _sort_latest_first(rows)
    }
    job_ids_by_period = defaultdict(set)
    for row in rows:
        source = row["source"]
        ingestion_date = row["ingestion_date"]
        week_start = ingestion_date.fromordinal(
            ingestion_date.toordinal() - ingestion_date.weekday()
        )
        period_starts = {
            "week": week_start,
            "month": ingestion_date.replace(day=1),
            "all": first_date_by_source[source],
        }
        for grain, start in period_starts.items():
            job_ids_by_period[source, grain, start].add(row["job_id"])

    result_df = estimates.approx_distinct_postings(spark, folder)

    assert result_df.columns == ["source", "grain", "period_start", "postings"]
    assert {row[:3]: row.postings for row in result_df.collect()} == approx_group_sizes(
        job_ids_by_period
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sightings_df = spark.range(600_000).selectExpr(
        "'feed' AS source",
        "string(id DIV 3) AS job_id",
        "date_add(DATE '2025-01-06', int(id % 5)) AS ingestion_date",
    )

    sketches_df = build_daily_posting_sketches(sightings_df)

    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    assert [
        row.postings for row in estimate_distinct_postings(sketches_df).collect()
    ] == [pytest.approx(200_000, rel=0.05)] * 3


def test_pickup_delay_percentiles_within_rank_error_bound(spark, folder):
    latest_first = _sort_latest_first(keyed_sightings(folder), "_bronze_ingested_at")
    first_ingested_at = {
        (row["source"], row["job_id"]): row["_bronze_ingested_at"]
        for row in latest_first
    }
    delays = defaultdict(list)
    for row in reference_sql_rows("dedup_postings", folder):
        if row["posted_at"] is not None:
            delay = first_ingested_at[row["source"], row["job_id"]] - row["posted_at"]
            delays[row["source"]].append(floor(delay.total_seconds()))

    rows = estimates.approx_pickup_delay(spark, folder).collect()

    assert {row[:2] for row in rows} == {
        (feed, p) for feed in delays for p in (50, 90, 99)
    }
    for row in rows:
        exact_delays = sorted(delays[row.source])
        ranks = range(
            bisect_left(exact_delays, row.delay_seconds),
            bisect_right(exact_delays, row.delay_seconds),
        )
        rank_error = min(
            abs(rank + 1 - len(exact_delays) * row.percentile / 100) for rank in ranks
        )
        assert row.postings == len(exact_delays)
        assert rank_error <= 0.005 * len(exact_delays) + 1


def test_frequent_tags_within_error_bound(spark, folder):
    exact_counts = defaultdict(Counter)
    for row in reference_sql_rows("dedup_postings", folder):
        exact_counts[row["source"]].update(
            {normalize_text(tag) for tag in row["tags"] or ()} - {None}
        )

    rows = estimates.approx_frequent_tags(spark, folder).collect()

    for row in rows:
        count = exact_counts[row.source][row.tag]
        assert row.total == exact_counts[row.source].total()
        assert count >= 0.005 * row.total >= abs(row.postings - count)
    for source, counts in exact_counts.items():
        frequent_tags = {
            tag for tag, count in counts.items() if count >= 0.01 * counts.total()
        }
        assert frequent_tags and frequent_tags <= {
            row.tag for row in rows if row.source == source
        }


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_size(spark):
    tag_expr = "CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    postings_df = spark.range(200_000).selectExpr(
        "'feed' AS source", f"array({tag_expr}) AS tags"
    )

    assert estimate_frequent_tags(postings_df).collect() == [
        ("feed", "common", pytest.approx(2_000, abs=1_000), 200_000)
    ]


def _sort_latest_first(rows, column="ingestion_date"):
    return sorted(rows, key=lambda row: row[column], reverse=True)
