"""Text enrichment for postings: clean the description, extract skills and assign labels.

Each step is a row-level transformation, so it needs no shuffle, works on streams, and can run after
deduplication: once per posting instead of once per sighting. Searching descriptions dominates the
cost, so functions that only return labels skip it when a title rule has already matched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, isnull, lit, split, when

from skilltide.functions.columns import built_once, with_column_no_pushdown
from skilltide.functions.markup import decode_entities, strip_html
from skilltide.functions.text import matching_text, join_tags
from skilltide.operators.classify import (
    SEARCHED_TAGS,
    SEARCHED_TITLE,
    classify,
    matches_any_term,
    label_by_stage,
    with_search_columns,
)
from skilltide.operators.tagging import has_any_skill, tag_skills
from skilltide.rules import Rulebook, SkillDictionary, Taxonomy


def with_clean_description(postings: DataFrame) -> DataFrame:
    """Add ``description_clean``. Strips HTML before decoding entities to preserve escaped markup."""
    return with_column_no_pushdown(
        postings, "description_clean", _clean_description_expr()
    )


def with_matching_text(postings: DataFrame) -> DataFrame:
    """Add ``matching_text`` from title, clean description and tags, cleaning first if needed."""
    if "description_clean" not in postings.columns:
        postings = with_clean_description(postings)
    return postings.withColumn(
        "matching_text", _matching_text_expr(col("description_clean"))
    )


def enrich(
    postings: DataFrame,
    dictionary: SkillDictionary,
    taxonomies: Iterable[Taxonomy] = (),
) -> DataFrame:
    """Add ``description_clean``, ``matching_text``, ``skills`` and one label per taxonomy."""
    return classify(tag_skills(with_matching_text(postings), dictionary), taxonomies)


def label(
    postings: DataFrame, dictionary: SkillDictionary, taxonomy: Taxonomy
) -> DataFrame:
    """Add one taxonomy's label and ``decided_by``: the stage that matched, or ``fallback``."""
    stages = label_by_stage(taxonomy)
    title_labelled = with_column_no_pushdown(
        with_search_columns(postings), "_by_title", stages["title"]
    )
    tagged = _with_skills_where(isnull("_by_title"), title_labelled, dictionary)
    stage_labels = {**stages, "title": col("_by_title")}
    # concat propagates nulls, so each stage is evaluated once, and only if no earlier one matched.
    first_match = coalesce(
        *(concat(lit(f"{stage}:"), expr) for stage, expr in stage_labels.items())
    )
    return with_column_no_pushdown(
        tagged, "_decision", split(first_match, ":", 2)
    ).select(
        *postings.columns,
        get("_decision", 1).alias(taxonomy.name),
        get("_decision", 0).alias("decided_by"),
    )


def flag_unclassified(postings: DataFrame, rules: Rulebook) -> DataFrame:
    """Add ``unclassified``, which is true if no rule in either taxonomy matches the posting."""
    title_matches = matches_any_term(col(SEARCHED_TITLE), rules.taxonomies)
    tags_match = matches_any_term(col(SEARCHED_TAGS), rules.taxonomies)
    df = with_column_no_pushdown(
        with_search_columns(postings), "_undecided", ~title_matches & ~tags_match
    )
    tagged = _with_skills_where(col("_undecided"), df, rules.skills)
    skill_terms = (
        rule.term for taxonomy in rules.taxonomies for rule in taxonomy.skill_rules
    )
    unclassified = col("_undecided") & ~has_any_skill(col("skills"), skill_terms)
    flagged = with_column_no_pushdown(tagged, "unclassified", unclassified)
    return flagged.select(*postings.columns, "unclassified")


def _with_skills_where(
    condition: Column, df: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Add ``skills`` where ``condition`` holds. Other rows skip the description and get no skills."""
    is_cleaned = "description_clean" in df.columns
    description = col("description_clean") if is_cleaned else _clean_description_expr()
    text = when(condition, _matching_text_expr(description)).otherwise("")
    return tag_skills(with_column_no_pushdown(df, "matching_text", text), dictionary)


@built_once
def _clean_description_expr() -> Column:
    return decode_entities(strip_html(col("description")))


def _matching_text_expr(description: Column) -> Column:
    return matching_text(col("title"), description, join_tags(col("tags")))
