"""Tests for posting classification by title, then skills, then tags."""

from __future__ import annotations

from random import Random

import pytest

from skilltide.operators.enrich import enrich, flag_unclassified, label
from skilltide.rules import NO_DOMAIN, NO_FIELD, LabelRule, Taxonomy
from tests.support.plain import classify_posting, find_skills

POSTING_SCHEMA = "title string, description string, tags array<string>"

LABEL_CASES = [
    ("Senior Data Engineer", "", [], "data engineer", NO_FIELD),
    ("Data Scientist", "", [], "data analyst", NO_FIELD),
    ("Full-Stack React Developer", "", [], "frontend", NO_FIELD),
    ("React Native Frontend Developer", "", [], "mobile", NO_FIELD),
    ("Backend Developer", "Kafka", [], "backend", NO_FIELD),
    ("Software Engineer", "React and dbt", [], "data engineer", NO_FIELD),
    ("Software Engineer", "Tableau", ["backend"], "data analyst", NO_FIELD),
    ("Generalist", "", ["data", None, "engineer"], "data engineer", NO_FIELD),
    ("Software\N{SOFT HYPHEN}entwickler:in", "", [], "full-stack", NO_FIELD),
    ("Java Entwicklerin", "", [], "full-stack", NO_FIELD),
    ("SAP Entwickler", "", [], NO_DOMAIN, "IT Support & Infrastructure"),
    ("Data Platform Architect", "", [], "data engineer", "IT Support & Infrastructure"),
    ("Healthcare Service Technician", "", [], NO_DOMAIN, "Skilled Trades"),
    ("Registered Nurse", "", [], NO_DOMAIN, "Healthcare"),
    ("Buchhalterin", "", [], NO_DOMAIN, "Finance & Accounting"),
    ("Vertriebsleiter", "", [], NO_DOMAIN, "Sales & Marketing"),
    ("HR Recruiter", "", [], NO_DOMAIN, "Administrative/Support"),
    ("Lehrer", "", [], NO_DOMAIN, "Education"),
    ("Lehrerin", "", [], NO_DOMAIN, NO_FIELD),
    ("VERKÄUFERIN", "", [], NO_DOMAIN, "Retail & Customer Service"),
    ("Barista", "", [], NO_DOMAIN, "Hospitality & Food Service"),
    ("Data Warehouse Specialist", "", [], NO_DOMAIN, "Manufacturing & Logistics"),
    ("Legal Counsel", "", [], NO_DOMAIN, "Legal & HR"),
    ("Product Owner", "", [], NO_DOMAIN, "Project & Product Management"),
    ("Generalist", "QuickBooks and Canva", [], NO_DOMAIN, "Sales & Marketing"),
    ("Generalist", "AutoCAD", ["legal"], NO_DOMAIN, "Skilled Trades"),
    ("Generalist", "", ["legal", "fullstack"], "full-stack", "Legal & HR"),
    ("Generalist", "We need a data engineer in sales", [], NO_DOMAIN, NO_FIELD),
    (None, None, None, NO_DOMAIN, NO_FIELD),
]


@pytest.fixture
def postings(spark):
    return spark.createDataFrame([case[:3] for case in LABEL_CASES], POSTING_SCHEMA)


def test_enrich_assigns_expected_labels(postings, rules):
    labelled_df = enrich(postings, rules.skills, rules.taxonomies)

    assert (
        labelled_df.select(*postings.columns, "domain", "broad_field").collect()
        == LABEL_CASES
    )


def test_label_assigns_same_labels_as_enrich(postings, rules):
    with_domain_df = label(postings, rules.skills, rules.domain).drop("decided_by")
    labelled_df = label(with_domain_df, rules.skills, rules.broad_field).drop(
        "decided_by"
    )

    assert labelled_df.collect() == LABEL_CASES


def test_unclassified_flag_requires_both_fallback_labels(postings, rules):
    flags = [row.unclassified for row in flag_unclassified(postings, rules).collect()]

    assert flags == [case[3:] == (NO_DOMAIN, NO_FIELD) for case in LABEL_CASES]


def test_interleaved_priorities_match_reference_implementation(spark, rules):
    rng = Random(3)
    words = ["red", "green", "blue", "grey", "pink"]
    skills = ["Python", "SQL", "Git"]
    rule_terms = [("text", f"|{a} {b}|") for a in words for b in words[:2]]
    rule_terms += [("skill", skill) for skill in skills[:2]]
    label_rules = [
        LabelRule(rule_id, kind, rng.randrange(3), f"label: {rule_id % 3}", term)
        for rule_id, (kind, term) in zip(
            rng.sample(range(100), len(rule_terms)), rule_terms
        )
    ]
    taxonomy = Taxonomy.of("colour", label_rules, fallback="none")
    rows = [
        (" ".join(rng.choices(words, k=3)), rng.choice(skills), rng.choices(words, k=3))
        for _ in range(300)
    ]

    labelled_df = label(
        spark.createDataFrame(rows, POSTING_SCHEMA), rules.skills, taxonomy
    )

    expected = [
        classify_posting(
            title, find_skills(description, rules.skills), " ".join(tags), taxonomy
        )
        for title, description, tags in rows
    ]
    assert labelled_df.select("colour", "decided_by").collect() == expected
    assert {stage for _, stage in expected} == {"title", "skill", "tags", "fallback"}


def test_taxonomy_without_rules_assigns_fallback_label(postings, rules):
    labelled_df = label(postings, rules.skills, Taxonomy.of("domain", []))

    assert set(labelled_df.select("domain", "decided_by").collect()) == {
        (NO_DOMAIN, "fallback")
    }
