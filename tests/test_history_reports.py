"""Tests for history and feed audit reports, with hand-calculated expected results."""

from __future__ import annotations

from pytest import approx

from skilltide.feeds import ARBEITNOW, REMOTEOK
from skilltide.queries import bronze, feeds, history
from skilltide.rules import NO_DOMAIN, NO_FIELD
from tests.support.tables import (
    day,
    make_timestamp,
    make_response,
    make_sightings,
    make_sighting,
)


def test_late_arriving_row_affects_only_snapshots_after_ingestion(run):
    rows = [
        make_sighting(ARBEITNOW, "1", 5, make_timestamp(6, 23.99), title="Rust"),
        make_sighting(ARBEITNOW, "1", 5, make_timestamp(6, 23.99), title="Git"),
        make_sighting(ARBEITNOW, "1", 5, make_timestamp(7, 0), title="AWS"),
        make_sighting(ARBEITNOW, "1", 4, make_timestamp(14, 0), title="SQL"),
    ]

    assert sorted(run(history.gold_history_backfill, bronze_arbeitnow=rows)) == [
        (day(6), NO_DOMAIN, "Git", 1),
        (day(13), NO_DOMAIN, "Git", 1),
        (day(20), NO_DOMAIN, "SQL", 1),
    ]


def test_posting_versions_include_reverted_edits_and_break_ties_by_content(run):
    rows = (
        make_sightings("1", 0, 1, 3, 9, title="b")
        + make_sightings("1", 3, title="a")
        + make_sightings("1", 9, title="c")
    )
    rows.append(make_sighting(ARBEITNOW, "1", 1, make_timestamp(1, 9), title="a"))

    assert [
        row[2:6] for row in run(history.posting_versions, bronze_arbeitnow=rows)
    ] == [
        (1, day(0), day(3), "b"),
        (2, day(3), day(9), "a"),
        (3, day(9), None, "b"),
    ]


def test_weekly_demand_compares_with_previous_calendar_week(run):
    rows = [
        make_sighting(ARBEITNOW, str(day_offset), day_offset, title="Git")
        for day_offset in (0, 6, 7, 21)
    ] + make_sightings("x", 13)

    assert sorted(run(history.skill_demand_weekly, bronze_arbeitnow=rows)) == [
        (day(0), NO_DOMAIN, "Git", 2, 2, 1.0, 0),
        (day(7), NO_DOMAIN, "Git", 1, 2, 0.5, 2),
        (day(21), NO_DOMAIN, "Git", 1, 1, 1.0, 0),
    ]


def test_active_demand_fills_sighting_gaps_and_uses_seven_day_moving_average(run):
    rows = (
        make_sightings("1", 0, 2, title="Git")
        + make_sightings("2", 2, title="Git")
        + make_sightings("3", 8, 9, title="Git")
    )

    assert sorted(run(history.active_skill_demand_daily, bronze_arbeitnow=rows)) == [
        (day(day_offset), NO_DOMAIN, "Git", active_count, approx(rolling_sum / 7))
        for day_offset, active_count, rolling_sum in [
            (0, 1, 1),
            (1, 1, 2),
            (2, 2, 4),
            (8, 1, 3),
            (9, 1, 2),
        ]
    ]


def test_daily_flow_includes_days_without_sightings(run):
    rows = (
        make_sightings("1", 0, 0, 3)
        + make_sightings("2", 0)
        + make_sightings("3", 2, 3)
        + make_sightings(None, 5)
    )

    assert sorted(run(history.posting_flow_daily, bronze_arbeitnow=rows)) == [
        ("arbeitnow", day(0), 2, 2, 1, 2),
        ("arbeitnow", day(1), 0, 0, 0, 1),
        ("arbeitnow", day(2), 1, 1, 0, 2),
        ("arbeitnow", day(3), 2, 0, 2, 2),
    ]


def test_lifetime_percentiles_are_not_interpolated(run):
    rows = [
        row
        for last_day in range(10)
        for row in make_sightings(str(last_day), 0, last_day)
    ]

    assert run(history.posting_lifetime_by_label, bronze_arbeitnow=rows) == [
        ("broad_field", NO_FIELD, 10, 5.5, 5, 9, 10, 1.9),
        ("domain", NO_DOMAIN, 10, 5.5, 5, 9, 10, 1.9),
    ]


def test_label_drift_compares_only_first_and_last_sightings(run):
    edits = {
        "moved": ["Nurse Git", "Backend SQL AWS"],
        "undone": ["Git", "SQL", "Git!"],
    }
    rows = [
        make_sighting(ARBEITNOW, key, day_offset, title=title)
        for key in edits
        for day_offset, title in enumerate(edits[key])
    ]
    labels = NO_DOMAIN, "backend", "Healthcare", NO_FIELD

    assert run(history.edit_label_drift, bronze_arbeitnow=rows) == [
        ("arbeitnow", "moved", *labels, ["AWS", "SQL"], ["Git"])
    ]


def test_quality_profile_counts_invalid_fields_only_in_keyed_rows(run):
    invalid_fields = {
        "title": "\N{NO-BREAK SPACE}",
        "tags": '["cut',
        "posted_at": "soon",
    }
    rows = make_sightings("1", 0, 0, **invalid_fields) + make_sightings(
        "2", 0, title="Cook", tags="[]", posted_at="5"
    )
    rows += make_sightings(None, 0, **invalid_fields) + make_sightings(
        None, 0, _corrupt_record="{"
    )

    assert run(bronze.bronze_quality_profile, bronze_arbeitnow=rows) == [
        ("arbeitnow", day(0), 5, 1, 2, 2, 1, 2, 2, 2)
    ]


def test_late_arrival_cutoff_is_utc_midnight(run):
    assert run(
        bronze.feed_calendar_audit,
        bronze_arbeitnow=[
            make_sighting(ARBEITNOW, "1", 0, make_timestamp(0, hours))
            for hours in (23.99, 24)
        ],
        bronze_remoteok=make_sightings("1", 1, feed=REMOTEOK),
    ) == [
        ("arbeitnow", day(0), 2, 1, 1, 1, "late"),
        ("arbeitnow", day(1), 0, 0, 0, None, "missing"),
        ("remoteok", day(0), 0, 0, 0, None, "missing"),
        ("remoteok", day(1), 1, 1, 0, 0, "ok"),
    ]


def test_pull_completeness_reports_each_stop_reason(run):
    non_empty_page = {"data": [{"slug": "x"}]}
    pulls = {
        1: ([], dict.fromkeys(range(1, 53), non_empty_page)),
        2: ("[", {1: non_empty_page, 3: non_empty_page}),
        3: (None, {1: "<html>", 2: non_empty_page}),
        4: (None, {1: non_empty_page, 2: {"data": []}}),
    }
    rows = []
    for pull_id, (remoteok_body, arbeitnow_pages) in pulls.items():
        rows += [
            make_response(pull_id, "remoteok", 1, remoteok_body, make_timestamp(0))
        ] * (remoteok_body is not None)
        rows += [
            make_response(pull_id, "arbeitnow", *page, make_timestamp(0))
            for page in arbeitnow_pages.items()
        ]

    assert run(feeds.pull_completeness, feed_responses=rows * 2) == [
        (1, "ok", 50, "page_limit", 2),
        (2, "unreadable", 1, "absent", 1),
        (3, "absent", 0, "unreadable", 1),
        (4, "absent", 1, "empty", 0),
    ]
