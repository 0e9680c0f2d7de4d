"""Tests for demand, employer and offer reports, with hand-calculated expected results."""

from __future__ import annotations

from pytest import approx

from skilltide.feeds import REMOTEOK
from skilltide.queries import demand, employers, offers
from skilltide.rules import NO_DOMAIN, NO_FIELD
from tests.support.tables import day, postings, make_sightings


def test_category_rollup_counts_a_posting_once_per_group(run):
    rows = postings("Backend Java Rust Git", "Cook Java")

    assert run(demand.category_demand_rollup, bronze_arbeitnow=rows) == [
        ("(all)", "(all)", 4, 2, 3),
        ("(all)", "devops", 1, 1, 1),
        ("(all)", "language", 3, 2, 2),
        ("backend", "(all)", 3, 1, 3),
        ("backend", "devops", 1, 1, 1),
        ("backend", "language", 2, 1, 2),
        (NO_DOMAIN, "(all)", 1, 1, 1),
        (NO_DOMAIN, "language", 1, 1, 1),
    ]


def test_distinctive_skills_require_five_postings_and_break_ties_by_count_then_name(
    run,
):
    backend_titles = ["Backend SQL Git AWS Java Rust"] * 4 + [
        "Backend SQL Git AWS Java",
        "Backend SQL",
    ]
    rows = postings(*backend_titles, *["Java"] * 5, "Cook")

    assert run(demand.distinctive_skills, bronze_arbeitnow=rows) == [
        ("domain", "backend", "AWS", 5, approx(2), 2),
        ("domain", "backend", "Git", 5, approx(2), 3),
        ("domain", "backend", "Java", 5, approx(1), 4),
        ("domain", "backend", "SQL", 6, approx(2), 1),
    ]


def test_fallback_rates_distinguish_partially_classified_from_unclassified(run):
    assert run(
        demand.fallback_rate_by_feed,
        bronze_arbeitnow=postings("Backend", "Nurse", "Teacher", "Cook")
        + make_sightings("3", 1, 2),
        bronze_remoteok=postings("Backend Architect", feed=REMOTEOK),
    ) == [("arbeitnow", 4, 3, 2, 1, 0.75, 0.25), ("remoteok", 1, 0, 0, 0, 0.0, 0.0)]


def test_label_distributions_break_ties_by_name(run):
    rows = postings("Backend", "Backend Teacher", "Nurse", "Cook")

    assert run(demand.label_distribution, bronze_arbeitnow=rows) == [
        ("broad_field", "Education", 1, 2),
        ("broad_field", "Healthcare", 1, 3),
        ("broad_field", NO_FIELD, 2, 1),
        ("domain", "backend", 2, 1),
        ("domain", NO_DOMAIN, 2, 2),
    ]
    assert run(demand.residual_field_distribution, bronze_arbeitnow=rows) == [
        ("Healthcare", 1, 1),
        (NO_FIELD, 1, 2),
    ]


def test_served_demand_counts_postings_without_skills_and_skips_fallbacks(run):
    rows = postings("Backend SQL Git", "Backend", "Nurse Excel", "Cook Excel")

    assert run(demand.serve_skill_demand, bronze_arbeitnow=rows) == [
        ("broad_field", "Healthcare", "Excel", 1, 1, 1.0, 1),
        ("domain", "backend", "Git", 1, 2, 0.5, 1),
        ("domain", "backend", "SQL", 1, 2, 0.5, 2),
    ]


def test_skill_pairs_are_in_code_point_order(run):
    rows = postings("ETL dbt SQL", "ETL dbt", "ETL dbt", "ETL", "Cook SQL")

    assert run(demand.skill_cooccurrence, bronze_arbeitnow=rows) == [
        ("data engineer", "SQL", "dbt", 1, 1, 3, approx(1 / 3), approx(4 / 3))
    ]


def test_employer_main_field_excludes_fallback_label(run):
    titles = "Nurse SQL", "Teacher SQL", "Backend AWS Git Java PHP Rust", "Cook"

    assert run(
        employers.employer_profiles,
        bronze_arbeitnow=postings(*titles, company="ACME  Ltd")
        + make_sightings("x", 2, company="Solo"),
        bronze_remoteok=make_sightings("1", 3, 9, feed=REMOTEOK, company="acme ltd"),
    ) == [
        (
            "acme ltd",
            5,
            2,
            day(0),
            day(9),
            1,
            "Education",
            ["SQL", "AWS", "Git", "Java", "PHP"],
        ),
        ("solo", 1, 1, day(2), day(2), 0, None, []),
    ]


def test_weighted_demand_weights_employers_equally(run):
    rows = postings("Git", "Git", "Git", "Cook", company="Agency") + make_sightings(
        "n", 0, title="Git"
    )
    rows += make_sightings("a", 0, title="Git", company="A") + make_sightings(
        "b", 0, company="B"
    )

    assert run(employers.employer_weighted_demand, bronze_arbeitnow=rows) == [
        (NO_DOMAIN, "Git", 4, 2, 0.75, approx(1.75 / 3))
    ]


def test_job_types_use_first_non_empty_value_per_posting(run):
    rows = make_sightings(
        "1", 0, job_types='["Full Time", "full  time", "Contract"]'
    ) + make_sightings("2", 0)
    rows += (
        make_sightings("3", 0, job_types="[]")
        + make_sightings("3", 1, job_types='["Contract"]')
        + make_sightings("4", 0)
    )

    assert run(offers.job_types_by_domain, bronze_arbeitnow=rows) == [
        (NO_DOMAIN, "contract", 2, 0.5),
        (NO_DOMAIN, "full time", 1, 0.25),
    ]
