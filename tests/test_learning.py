"""Tests for the ML models, evaluated on held-out postings."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from skilltide.feeds import ARBEITNOW
from skilltide.operators.ranking import top_fraction_conditions
from skilltide.queries import learning
from skilltide.rules import NO_DOMAIN, NO_FIELD
from tests.support.compare import reference_sql_rows
from tests.support.tables import make_timestamp, read_rows, make_sighting, write_dataset


def get_review_labels(dataset_dir, taxonomy):
    reviews = read_rows(dataset_dir, "posting_reviews")
    sorted_reviews = sorted(
        reviews, key=lambda row: (row["reviewed_at"], row["review_id"])
    )
    return {
        (r["source"], r["job_id"]): r[taxonomy]
        for r in sorted_reviews
        if r[taxonomy] is not None
    }


def build_labeled_dataset(dataset_dir, postings, domains=()):
    """Write one ``(title, description)`` posting per day, labeling the earliest with ``domains``."""
    rows = [
        make_sighting(
            ARBEITNOW, str(n), n, title=title, description=text, company=f"Firm {n % 4}"
        )
        for n, (title, text) in enumerate(postings)
    ]
    reviews = [
        dict(
            review_id=n,
            source="arbeitnow",
            job_id=str(n),
            reviewed_at=make_timestamp(0),
            domain=domain,
        )
        for n, domain in enumerate(domains)
    ]
    return write_dataset(dataset_dir, bronze_arbeitnow=rows, posting_reviews=reviews)


def test_train_test_split_is_chronological(spark, awkward_dir):
    review_labels = get_review_labels(awkward_dir, "domain")
    postings = reference_sql_rows("posting_recurrence", awkward_dir)
    sorted_postings = sorted(
        (p["first_seen_ingestion_date"], p["source"], p["job_id"]) for p in postings
    )
    reviewed_keys = [
        posting[1:] for posting in sorted_postings if posting[1:] in review_labels
    ]
    train_keys = reviewed_keys[: len(reviewed_keys) * 4 // 5]
    splits = {posting[1:]: "unreviewed" for posting in sorted_postings}
    splits |= dict.fromkeys(reviewed_keys, "test") | dict.fromkeys(train_keys, "train")

    rows = learning.learn_domain_classifier(spark, awkward_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (*key, split) for key, split in splits.items()
    )
    assert all(row.verdict == review_labels.get(row[:2]) for row in rows)
    assert {row.predicted for row in rows} <= {review_labels[key] for key in train_keys}
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_domain_classifier_halves_majority_class_baseline_error(
    spark, large_sample_dir
):
    rows = learning.learn_domain_classifier(spark, large_sample_dir).collect()

    ((majority_label, _),) = Counter(
        row.verdict for row in rows if row.split == "train"
    ).most_common(1)
    held_out = [row for row in rows if row.split == "test"]
    error_count = sum(row.predicted != row.verdict for row in held_out)
    assert len(held_out) > 200
    assert error_count <= sum(majority_label != row.verdict for row in held_out) / 2


def test_binary_classifier_trains_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    dataset_dir = build_labeled_dataset(
        tmp_path, [("Pipeline", ""), ("Screen", "")] * 5, ["data", "web"] * 5
    )

    rows = learning.learn_domain_classifier(spark, dataset_dir).collect()

    assert all(row.predicted == row.verdict for row in rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def train_and_predict(name, test_labels):
        postings = [("Pipeline Builder", "tables"), ("Screen Painter", "pixels")] * 5
        dataset_dir = build_labeled_dataset(
            tmp_path / name, postings, ["data", "web"] * 4 + test_labels
        )
        rows = learning.learn_domain_classifier(spark, dataset_dir).collect()
        return {row.job_id: (row.predicted, round(row.confidence, 6)) for row in rows}

    baseline = train_and_predict("truthful", ["data", "web"])

    assert train_and_predict("misleading", ["web", "novel"]) == baseline
    assert (baseline["8"][0], baseline["9"][0]) == ("data", "web")


@pytest.mark.parametrize(
    ("domains", "answer"),
    [
        (["a"], (None, None)),
        (["a"] * 5, ("a", 1.0)),
        (["a", "b", "b", "b", "c"], ("b", 0.75)),
    ],
    ids=["no training postings", "one label", "no words"],
)
def test_domain_classifier_handles_degenerate_training_data(
    spark, tmp_path, domains, answer
):
    dataset_dir = build_labeled_dataset(tmp_path, [(None, None)] * 6, domains)

    rows = learning.learn_domain_classifier(spark, dataset_dir).collect()

    assert {(row.predicted, row.confidence) for row in rows} == {answer}


@pytest.mark.parametrize("size", [1, 7, 1_003])
def test_top_fraction_is_exact_across_range_partitions(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(size).selectExpr("id DIV 100 AS coarse", "id").repartition(5)

    top_df = df.filter(*top_fraction_conditions(df, ["coarse", "id"], Fraction(4, 5)))

    assert sorted(row.id for row in top_df.collect()) == list(range(size * 4 // 5))


def test_suggests_known_field_for_each_unclassified_posting(spark, awkward_dir):
    postings = reference_sql_rows("postings_dim", awkward_dir)
    unclassified = [
        p for p in postings if (p["domain"], p["broad_field"]) == (NO_DOMAIN, NO_FIELD)
    ]
    review_labels = get_review_labels(awkward_dir, "broad_field")

    rows = learning.suggest_broad_field(spark, awkward_dir).collect()

    keys = [(posting["source"], posting["job_id"]) for posting in unclassified]
    assert sorted(row[:2] for row in rows) == sorted(keys)
    assert {row.suggested for row in rows} <= {p["broad_field"] for p in postings} - {
        NO_FIELD
    }
    assert all(
        0 <= row.confidence <= 1 and row.verdict == review_labels.get(row[:2])
        for row in rows
    )


def test_suggested_fields_meet_minimum_accuracy(spark, large_sample_dir):
    rows = learning.suggest_broad_field(spark, large_sample_dir).collect()

    reviewed = [row for row in rows if row.verdict not in (None, NO_FIELD)]
    assert len(reviewed) >= 50, "too few reviews to tell"
    assert sum(row.suggested == row.verdict for row in reviewed) >= 0.4 * len(reviewed)


def test_clustering_separates_unclassified_occupations(spark, tmp_path):
    occupations = [
        "Marine Biologist",
        "Video Editor",
        "Piano Tuner",
        "Accountant",
        "Nurse",
    ]
    titles = [
        f"{seniority}{occupation}"
        for occupation in occupations
        for seniority in ("", "Senior ")
    ] * 3
    dataset_dir = build_labeled_dataset(
        tmp_path, [(title, "") for title in [*titles, None, "Senior"]]
    )

    rows = learning.cluster_unclassified_postings(spark, dataset_dir).collect()

    assert sorted(
        (row.top_terms, row.top_titles[:1], row.postings) for row in rows
    ) == [
        ([], [], 1),
        ([], ["senior"], 1),
        (["biologist", "marine"], ["marine biologist"], 6),
        (["editor", "video"], ["senior video editor"], 6),
        (["piano", "tuner"], ["piano tuner"], 6),
    ]


def test_clusters_all_non_empty_postings_with_large_vocabulary(spark, tmp_path):
    title_only = [(f"craft{i // 2}", None) for i in range(6_000)]
    dataset_dir = build_labeled_dataset(
        tmp_path, [*title_only, (None, "<p>tunes pianos</p>"), (None, None)]
    )

    rows = learning.cluster_unclassified_postings(spark, dataset_dir).collect()

    assert [row.postings for row in rows if row.cluster == 0] == [1]
    assert sum(row.postings for row in rows) == 6_002


def test_domain_classifier_learns_rarest_of_many_labels(spark, tmp_path):
    label_ids = [200, *range(200), *range(200), *range(101)]
    dataset_dir = build_labeled_dataset(
        tmp_path, [(f"craft{n} trade{n}", "") for n in label_ids], map(str, label_ids)
    )

    rows = learning.learn_domain_classifier(spark, dataset_dir).collect()

    assert len({row.predicted for row in rows if row.predicted == row.verdict}) == 201


def test_skill_discovery_returns_all_terms_meeting_thresholds(spark, tmp_path):
    new_tools = [f"tool{i}" for i in range(51)]
    template = "<li>Practice in {0} helps</li><li>You use {0} daily</li><li>We teach {0} too</li>"
    dataset_dir = build_labeled_dataset(
        tmp_path, [("", template.format(tool)) for tool in new_tools + ["Git"] * 60]
    )

    rows = learning.discover_skill_terms(spark, dataset_dir).collect()

    assert sorted((row.position, row.term) for row in rows) == list(
        enumerate(sorted(new_tools), 1)
    )


def test_clusters_cover_every_unclassified_posting(spark, awkward_dir):
    rows = learning.cluster_unclassified_postings(spark, awkward_dir).collect()

    feed_stats = reference_sql_rows("fallback_rate_by_feed", awkward_dir)
    assert sum(row.postings for row in rows) == sum(
        stats["no_label"] for stats in feed_stats
    )


def test_skill_discovery_finds_terms_in_known_skill_contexts(spark, tmp_path):
    tools = ["Python", "Kafka", "Docker", "Zelmflow", "Kubernets", "ReactJS"]
    template = (
        "<li>Practice in {} helps</li><li>You use {} daily</li><li>We teach {} too</li>"
    )
    texts = [template.format(tool, tool, tool) for tool in tools]
    texts += [
        f"<p>At home in {word} already</p>" for word in ("Java", "Rust", "Hamburg")
    ]
    dataset_dir = build_labeled_dataset(
        tmp_path, [("Engineer", text) for text in [*texts * 5, "", None]]
    )

    rows = learning.discover_skill_terms(spark, dataset_dir).collect()

    assert {row.term: (row.postings, row.spelling_of) for row in rows} == {
        "zelmflow": (5, None),
        "kubernets": (5, "Kubernetes"),
        "reactjs": (5, "React"),
    }


def test_skill_discovery_finds_new_draft_skills(spark, large_sample_dir, rules):
    drafts = read_rows(large_sample_dir, "skill_drafts")
    unambiguous_skills = {draft["skill"] for draft in drafts if draft["terms"]}
    new_skills = {
        skill.lower() for skill in unambiguous_skills - set(rules.skills.names)
    }

    rows = learning.discover_skill_terms(spark, large_sample_dir).collect()

    assert new_skills and new_skills <= {row.term for row in rows if row.position <= 20}
