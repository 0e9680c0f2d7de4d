"""Boundary condition tests for reports, with hand-calculated expected results."""

from __future__ import annotations

from skilltide.feeds import ARBEITNOW, REMOTEOK
from skilltide.queries import demand, employers, feeds, history, warehouse
from skilltide.rules import NO_DOMAIN
from tests.support.tables import (
    day,
    make_timestamp,
    make_landed_file,
    make_response,
    make_sightings,
    make_sighting,
)


def test_repost_detection_matches_gaps_of_one_to_thirty_days(run):
    rows = []
    for gap in (0, 1, 30, 31):
        job = {"company": "Acme", "title": f"Job {gap}"}
        rows += make_sightings(f"old {gap}", 0, 2, **job) + make_sightings(
            f"new {gap}", 2 + gap, **job
        )

    assert run(employers.repost_detection, bronze_arbeitnow=rows) == [
        ("arbeitnow", "new 1", "old 1", 1),
        ("arbeitnow", "new 30", "old 30", 30),
    ]


def test_cross_feed_matches_rank_by_absolute_gap_then_date_then_key(run):
    job = {"company": "Acme", "title": "Cook"}
    first_seen_days = {
        "far before": 5,
        "before": 6,
        "z": 17,
        "y": 17,
        "a": 23,
        "after": 34,
        "far after": 35,
    }

    assert run(
        employers.cross_feed_matches,
        bronze_remoteok=make_sightings("1", 20, feed=REMOTEOK, **job),
        bronze_arbeitnow=[
            make_sighting(ARBEITNOW, key, day_offset, **job)
            for key, day_offset in first_seen_days.items()
        ],
    ) == [("1", "y", -3, 5)]


def test_posting_survival_uses_per_feed_end_date(run):
    assert run(
        history.posting_survival,
        bronze_remoteok=make_sightings("still open", 0, feed=REMOTEOK),
        bronze_arbeitnow=make_sightings("closed", 16)
        + make_sightings("just open", 17)
        + make_sightings("latest", 19, 20),
    ) == [(NO_DOMAIN, 1, 4, 1, 0.75), (NO_DOMAIN, 2, 1, 0, 0.75)]


def test_forecast_skill_demand_uses_only_complete_weeks_and_clamps_at_zero(run):
    def run_forecast(day_offsets):
        rows = [
            make_sighting(ARBEITNOW, str(i), day_offset, title="Git")
            for i, day_offset in enumerate(day_offsets)
        ]
        return sorted(run(history.forecast_skill_demand, bronze_arbeitnow=rows))

    assert run_forecast([1, 1, 1, *[7] * 4, *[20] * 3, 26]) == [
        (NO_DOMAIN, "Git", day(21), -1.0, 2.0),
        (NO_DOMAIN, "Git", day(28), -1.0, 1.0),
        (NO_DOMAIN, "Git", day(35), -1.0, 0.0),
        (NO_DOMAIN, "Git", day(42), -1.0, 0.0),
    ]
    assert run_forecast([0, 12]) == []


def test_landing_counts_use_first_response_date_for_pull(run):
    assert run(
        feeds.landing_counts,
        feed_responses=[
            make_response(
                1, "remoteok", 1, [{"legal": "notice"}], make_timestamp(0, 23.99)
            ),
            make_response(
                1,
                "arbeitnow",
                1,
                {"data": [{}, {"slug": None}]},
                make_timestamp(1, 0.01),
            ),
        ],
    ) == [
        (1, "arbeitnow", day(0), 2, 1),
        (1, "remoteok", day(0), 0, 1),
        (1, "total", day(0), 2, 2),
    ]


def test_landing_backlog_backdates_only_from_an_earlier_day(run):
    pending_records = [{"slug": key} for key in ("earlier", "same day", "later", "new")]

    assert run(
        feeds.landing_backlog,
        bronze_arbeitnow=make_sightings("earlier", 6)
        + make_sightings("same day", 5)
        + make_sightings("later", 4),
        landing_lines=[
            row
            for day_offset in (5, 6)
            for row in make_landed_file("arbeitnow", day_offset, "x", pending_records)
        ],
    ) == [("arbeitnow", day(5), 4, 1, 1), ("arbeitnow", day(6), 4, 0, 0)]


def test_silver_incremental_merge_uses_seven_day_window_from_midnight(run):
    midnight = make_timestamp(14, 0)
    before_midnight = make_timestamp(14, -1e-6)
    rows = [
        make_sighting(ARBEITNOW, "before", 13, before_midnight),
        make_sighting(ARBEITNOW, "on the stroke", 13, midnight),
        *make_sightings("backdated", 5, title="edited"),
        make_sighting(ARBEITNOW, "backdated", 4, make_timestamp(20), title="original"),
        *make_sightings("same day again", 5),
        make_sighting(
            ARBEITNOW, "same day again", 5, make_timestamp(20), title="ignored"
        ),
        *make_sightings("still listed", 5, 20),
    ]

    merged = run(warehouse.silver_incremental_merge, bronze_arbeitnow=rows)

    assert {row[1]: (row[2], row[-1]) for row in merged} == {
        "before": (None, "unchanged"),
        "on the stroke": (None, "inserted"),
        "backdated": ("original", "replaced"),
        "same day again": (None, "unchanged"),
        "still listed": (None, "extended"),
    }


def test_dashboard_panels_show_six_fixed_domains_regardless_of_rules(run):
    rule = {"taxonomy": "domain", "kind": "text", "priority": 1}

    panels = run(
        warehouse.dashboard_panels,
        label_rules=[
            rule | {"rule_id": 1, "label": "embedded", "term": "firmware"},
            rule | {"rule_id": 2, "label": "mobile", "term": "ios"},
        ],
        bronze_arbeitnow=make_sightings("1", 0, title="Firmware in Rust")
        + make_sightings("2", 0, title="iOS, Swift"),
    )

    assert sorted((row[2], row[1], *row[3:]) for row in panels) == [
        (1, "data engineer", 0, [], []),
        (2, "data analyst", 0, [], []),
        (3, "frontend", 0, [], []),
        (4, "backend", 0, [], []),
        (5, "full-stack", 0, [], []),
        (6, "mobile", 1, ["Swift"], [1]),
    ]


def test_frequent_skill_sets_require_three_postings_and_five_percent_support(run):
    counts_by_title = {
        "Backend": (3, 0),
        "Frontend": (2, 0),
        "ETL": (4, 76),
        "Flutter": (4, 77),
    }
    rows = [
        make_sighting(ARBEITNOW, f"{title} {i}", 0, title=title, description=text)
        for title, (num_with_skills, num_without_skills) in counts_by_title.items()
        for i, text in enumerate(
            ["SQL, Git"] * num_with_skills + [""] * num_without_skills
        )
    ]

    assert run(demand.frequent_skill_sets, bronze_arbeitnow=rows) == [
        ("backend", "Git, SQL", 2, 3, 1.0),
        ("data engineer", "Git, SQL", 2, 4, 0.05),
    ]


def test_top_five_skills_per_domain_break_ties_by_name(run):
    rows = make_sightings(
        "1", 0, title="Backend", description="dbt, SQL, Git, AWS, Rust, Java"
    )

    assert run(demand.top_five_skills_per_domain, bronze_arbeitnow=rows) == [
        ("backend", skill, 1, rank)
        for rank, skill in enumerate(["AWS", "Git", "Java", "Rust", "SQL"], start=1)
    ]
