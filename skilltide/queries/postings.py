"""Queries that expose each transformation step from Bronze rows to labelled postings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skilltide.dataset import Dataset, open_dataset
from skilltide.feeds import ARBEITNOW, REMOTEOK, Feed
from skilltide.functions import markup, text
from skilltide.operators.classify import labels_by_skill
from skilltide.operators.dedup import RECURRENCE_COLUMNS
from skilltide.operators.demand import attach_category, skill_facts
from skilltide.operators.enrich import label, with_clean_description, with_matching_text
from skilltide.operators.normalize import (
    CONTENT_COLUMNS,
    INGESTION_DATE,
    POSTING_KEY,
    union_across_feeds,
    normalize,
)
from skilltide.operators.tagging import evaluate_guards
from skilltide.rules import BROAD_FIELD, DOMAIN, TAXONOMIES


def normalize_remoteok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the remoteok Bronze rows to the common sightings schema."""
    return open_dataset(spark, data_dir).sightings_of(REMOTEOK)


def normalize_arbeitnow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the arbeitnow Bronze rows to the common sightings schema."""
    return open_dataset(spark, data_dir).sightings_of(ARBEITNOW)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all feeds into one sighting per Bronze row, keeping duplicates and missing keys."""
    return open_dataset(spark, data_dir).sightings()


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting's ``raw`` tag string and parsed tags (null if not an array)."""
    return _compare_raw_and_normalized(
        open_dataset(spark, data_dir), "tags", lambda feed: feed.tags
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting's ``raw`` posting time and the parsed timestamp."""
    return _compare_raw_and_normalized(
        open_dataset(spark, data_dir), "posted_at", lambda feed: feed.posted_at
    )


def preferred_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting's ``raw`` preferred URL and the URL that was selected."""
    return _compare_raw_and_normalized(
        open_dataset(spark, data_dir), "url", lambda feed: feed.urls[0]
    )


def remote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting's ``raw`` remote field, if its feed has one, and the derived flag."""
    return _compare_raw_and_normalized(
        open_dataset(spark, data_dir), "remote", lambda feed: feed.remote
    )


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings, keeping first-seen content, first and last dates, and days seen.

    A job board relists a posting every day it is open, so counting sightings would overweight
    long-lived postings.
    """
    return open_dataset(spark, data_dir).postings()


def first_seen_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content of each posting's earliest sighting, ignoring later edits."""
    return (
        open_dataset(spark, data_dir).postings().select(*POSTING_KEY, *CONTENT_COLUMNS)
    )


def posting_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's first and last dates and days seen, without reading its content."""
    return (
        open_dataset(spark, data_dir)
        .postings()
        .select(*POSTING_KEY, *RECURRENCE_COLUMNS)
    )


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML markup from each posting's description, leaving entities encoded."""
    stripped = markup.strip_html(col("description")).alias("stripped")
    return (
        open_dataset(spark, data_dir)
        .postings(through="description")
        .select(*POSTING_KEY, stripped)
    )


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML markup from each posting's description and decode its entities."""
    postings = open_dataset(spark, data_dir).postings(through="description")
    return with_clean_description(postings).select(*POSTING_KEY, "description_clean")


def strip_invisible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's title as stored and with invisible characters removed for matching."""
    visible_title = text.strip_invisible(col("title")).alias("visible_title")
    return (
        open_dataset(spark, data_dir)
        .postings(through="title")
        .select(*POSTING_KEY, "title", visible_title)
    )


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's cleaned description and the full text used for skill matching."""
    postings = with_matching_text(open_dataset(spark, data_dir).postings())
    return postings.select(*POSTING_KEY, "description_clean", "matching_text")


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dictionary skills that each posting mentions, in dictionary order.

    Title, description and tags are searched. Ambiguous names such as R, C and Go must pass their
    guard conditions.
    """
    return (
        open_dataset(spark, data_dir).tagged_postings().select(*POSTING_KEY, "skills")
    )


def guarded_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's ambiguous skills, such as R, and whether any match is ``clean``."""
    outcomes = _guard_outcomes(open_dataset(spark, data_dir))
    return outcomes.filter("bare").select(*POSTING_KEY, "skill", "clean")


def cooccurrence_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches such as Go that require a co-occurring skill, with an ``accepted`` flag."""
    dataset = open_dataset(spark, data_dir)
    requires_cooccurrence = col("skill").isin(
        [rule.skill for rule in dataset.skills if rule.needs_any]
    )
    outcomes = _guard_outcomes(dataset).filter(requires_cooccurrence & col("clean"))
    return outcomes.select(*POSTING_KEY, "skill", "accepted")


def skill_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate label matched by a posting's skills, whether assigned or not."""
    dataset = open_dataset(spark, data_dir)
    candidate_labels = labels_by_skill(
        dataset.tagged_postings(), dataset.rules.taxonomies
    )
    return candidate_labels.select(*POSTING_KEY, "taxonomy", "label")


def classify_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's technical domain and whether title, skills or tags determined it."""
    return _label_decisions(open_dataset(spark, data_dir), DOMAIN)


def classify_broad_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's occupational field and whether title, skills or tags determined it."""
    return _label_decisions(open_dataset(spark, data_dir), BROAD_FIELD)


def postings_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings dimension: each posting's key, domain and broad field."""
    return (
        open_dataset(spark, data_dir)
        .labelled_postings()
        .select(*POSTING_KEY, *TAXONOMIES)
    )


def posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting and extracted skill."""
    return skill_facts(open_dataset(spark, data_dir).tagged_postings())


def labelled_skill_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting and skill, with the skill's category and the posting's labels."""
    dataset = open_dataset(spark, data_dir)
    facts = skill_facts(dataset.labelled_postings(), keep=(*POSTING_KEY, *TAXONOMIES))
    categorized = attach_category(facts, dataset.skills.to_table(spark))
    return categorized.select(*POSTING_KEY, "skill", "category", *TAXONOMIES)


def _label_decisions(dataset: Dataset, taxonomy: str) -> DataFrame:
    labelled = label(
        dataset.postings(), dataset.rules.skills, dataset.rules.taxonomy(taxonomy)
    )
    return labelled.select(*POSTING_KEY, taxonomy, "decided_by")


def _compare_raw_and_normalized(
    dataset: Dataset, column: str, get_raw_field: Callable[[Feed], str | None]
) -> DataFrame:
    def normalize_feed(feed: Feed) -> DataFrame:
        raw = (
            col(get_raw_field(feed))
            if get_raw_field(feed)
            else lit(None).cast("string")
        )
        return normalize(
            dataset.bronze(feed).withColumn("raw", raw),
            feed,
            keep=(INGESTION_DATE, "raw"),
        )

    return union_across_feeds(normalize_feed).select(
        *POSTING_KEY, INGESTION_DATE, "raw", column
    )


def _guard_outcomes(dataset: Dataset) -> DataFrame:
    return evaluate_guards(with_matching_text(dataset.postings()), dataset.skills)
