"""Tests for deduplicating sightings into postings."""

from __future__ import annotations

import pytest

from skilltide.dataset import Dataset
from skilltide.feeds import ARBEITNOW, REMOTEOK
from skilltide.operators.dedup import deduplicate
from skilltide.operators.normalize import CONTENT_COLUMNS
from tests.support.compare import collect_sorted_rows
from tests.support.tables import day, make_timestamp, make_sighting, write_dataset


@pytest.fixture(scope="module")
def postings(spark, tmp_path_factory):
    def make_row(key, day_offset, ingested_at=None, **fields):
        return make_sighting(ARBEITNOW, key, day_offset, ingested_at, **fields)

    rows = [
        *(
            make_row("edited", day_offset, title=f"day {day_offset}")
            for day_offset in (5, 2, 1)
        ),
        make_row("twice", 1, make_timestamp(1, 9), title="afternoon"),
        make_row("twice", 1, make_timestamp(1, 4), title="morning"),
        make_row("late", 2, title="on time"),
        make_row("late", 1, make_timestamp(30), title="took weeks"),
        make_row("untitled", 1),
        make_row("untitled", 2, title="added later"),
        *(make_row("tied title", 1, title=title) for title in ("😀", "\uff5e")),
        *(
            make_row("tied tags", 1, tags=tags)
            for tags in ('["b"]', '["a","a"]', '["a",null,"z"]')
        ),
        *(make_row("tied prefix", 1, tags=tags) for tags in ('["a",null]', '["a"]')),
        *(make_row(key, 1) for key in ("x", "X", " x", "", None)),
    ]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("dedup"),
        bronze_arbeitnow=rows,
        bronze_remoteok=[make_sighting(REMOTEOK, "x", 1)],
    )
    return {
        (row.source, row.job_id): row
        for row in Dataset(spark, data_dir).postings().collect()
    }


def test_recurrence_counts_distinct_days(postings):
    assert postings["arbeitnow", "edited"][-3:] == (day(1), day(5), 3)
    assert postings["arbeitnow", "twice"][-3:] == (day(1), day(1), 1)


@pytest.mark.parametrize(
    ("key", "title"),
    [
        ("edited", "day 1"),
        ("twice", "morning"),
        ("late", "took weeks"),
        ("untitled", None),
    ],
)
def test_all_content_comes_from_earliest_sighting(postings, key, title):
    assert postings["arbeitnow", key].title == title


def test_breaks_ties_by_content_sort_order(postings):
    assert postings["arbeitnow", "tied title"].title == "\uff5e"
    assert postings["arbeitnow", "tied tags"].tags == ["a", None, "z"]
    assert postings["arbeitnow", "tied prefix"].tags == ["a"]


def test_keys_match_exactly_within_each_feed(postings):
    assert {("arbeitnow", key) for key in ("x", "X", " x", "")} < set(postings)
    assert ("remoteok", "x") in postings
    assert ("arbeitnow", None) not in postings


def test_result_is_unaffected_by_duplicates_and_row_order(spark, awkward_dir):
    sightings_df = Dataset(spark, awkward_dir).sightings()

    shuffled_df = sightings_df.unionByName(sightings_df).repartition(7)

    assert collect_sorted_rows(deduplicate(shuffled_df)) == collect_sorted_rows(
        deduplicate(sightings_df)
    )


@pytest.mark.parametrize("through", CONTENT_COLUMNS[:-1])
def test_pruning_trailing_columns_preserves_values(spark, awkward_dir, through):
    dataset = Dataset(spark, awkward_dir)

    pruned_df = dataset.postings(through)

    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        dataset.postings().select(*pruned_df.columns)
    )
