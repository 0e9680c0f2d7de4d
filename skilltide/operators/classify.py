"""Rule-based posting classification. Title matches take precedence, then skills, then tags."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    rlike,
    struct,
    transform,
    when,
)

from skilltide.functions.columns import (
    built_once,
    collection_literal,
    let,
    with_column_no_pushdown,
)
from skilltide.functions.terms import Term, any_term_pattern
from skilltide.functions.text import matching_text, normalize_special_letters, join_tags
from skilltide.operators.tagging import has_any_skill
from skilltide.rules import (
    BROAD_FIELD,
    DOMAIN,
    NO_DOMAIN,
    NO_FIELD,
    LabelRule,
    Taxonomy,
)

SEARCHED_TITLE = "_title_text"
SEARCHED_TAGS = "_tag_text"

_HIT_SCHEMA = "struct<stage string, rule_id bigint, label string>"


def classify(postings: DataFrame, taxonomies: Iterable[Taxonomy]) -> DataFrame:
    """Add one label column per taxonomy. Requires ``title``, ``skills`` and ``tags``."""
    df = with_search_columns(postings)
    for taxonomy in taxonomies:
        label = coalesce(*label_by_stage(taxonomy).values())
        df = with_column_no_pushdown(df, taxonomy.name, label)
    return df.drop(SEARCHED_TITLE, SEARCHED_TAGS)


def with_search_columns(postings: DataFrame) -> DataFrame:
    """Add title and tag text for rule matching. Tags are concatenated, so a phrase may span tags."""
    return postings.withColumns(_search_columns())


@built_once
def label_by_stage(taxonomy: Taxonomy) -> dict[str, Column]:
    """Return each stage's label expression (null if no rule matches), in order of precedence.

    The expressions require ``skills`` and the columns added by :func:`with_search_columns`.
    """

    def first_matching_label(conditions: Iterable[tuple[str, Column]]) -> Column:
        null_label = lit(None).cast("string")
        return coalesce(
            *(when(condition, label) for label, condition in conditions), null_label
        )

    def classify_text(text: Column) -> Column:
        rule_groups = _group_consecutive_rules(taxonomy.text_rules)
        conditions = (
            (label, text.rlike(any_term_pattern(terms))) for label, terms in rule_groups
        )
        return when(
            matches_any_term(text, [taxonomy]), first_matching_label(conditions)
        )

    skills = col("skills")
    skill_groups = _group_consecutive_rules(taxonomy.skill_rules)
    return {
        "title": classify_text(col(SEARCHED_TITLE)),
        "skill": first_matching_label(
            (label, has_any_skill(skills, names)) for label, names in skill_groups
        ),
        "tags": classify_text(col(SEARCHED_TAGS)),
        "fallback": lit(taxonomy.fallback),
    }


def matches_any_term(text: Column, taxonomies: Iterable[Taxonomy]) -> Column:
    """Return whether ``text`` matches any text rule in the taxonomies.

    Do not use this inside a lambda, where Spark would decode the long pattern for every row.
    """
    terms = (rule.term for taxonomy in taxonomies for rule in taxonomy.text_rules)
    return text.rlike(any_term_pattern(terms))


def is_unclassified() -> Column:
    """Return whether a posting has the fallback label in both taxonomies."""
    return (col(DOMAIN) == NO_DOMAIN) & (col(BROAD_FIELD) == NO_FIELD)


def rule_hits(postings: DataFrame, taxonomies: Iterable[Taxonomy]) -> DataFrame:
    """Return one row per posting and ``taxonomy``, with all matching rules in ``hits``.

    Each match is ``(stage, rule_id, label)``, and the first determines the label. Use this to
    audit rules; :func:`classify` is faster because it short-circuits on the first match.
    """
    per_taxonomy = (
        struct(
            lit(taxonomy.name).alias("taxonomy"), _match_rules(taxonomy).alias("hits")
        )
        for taxonomy in taxonomies
    )
    return with_search_columns(postings).select(
        *postings.columns, inline(array(*per_taxonomy))
    )


def labels_by_skill(postings: DataFrame, taxonomies: Iterable[Taxonomy]) -> DataFrame:
    """Return one row per posting and ``(taxonomy, label)`` with a matching skill rule."""
    skills_by_label: dict[tuple[str, str], list[str]] = defaultdict(list)
    for taxonomy in taxonomies:
        for rule in taxonomy.skill_rules:
            skills_by_label[taxonomy.name, rule.label].append(rule.term)
    labels = collection_literal(
        [
            {"taxonomy": name, "label": label, "of": skills}
            for (name, label), skills in skills_by_label.items()
        ],
        "array<struct<taxonomy string, label string, of array<string>>>",
    )
    matched_labels = F.filter(
        labels, lambda label: arrays_overlap("skills", label["of"])
    )
    return postings.select("*", inline(matched_labels)).drop("of")


@built_once
def _search_columns() -> dict[str, Column]:
    return {
        SEARCHED_TITLE: matching_text(col("title")),
        SEARCHED_TAGS: matching_text(join_tags(col("tags"))),
    }


def _group_consecutive_rules(rules: list[LabelRule]) -> list[tuple[str, list[str]]]:
    """Group the terms of consecutive rules with the same label so they can share one predicate."""
    groups = groupby(rules, key=lambda rule: rule.label)
    return [(label, [rule.term for rule in group]) for label, group in groups]


@built_once
def _match_rules(taxonomy: Taxonomy) -> Column:
    def match_text_rules(text: Column, stage: str) -> Column:
        def filter_rules(lower_text: Column) -> Column:
            return F.filter(
                _rule_array(taxonomy.text_rules, stage),
                lambda rule: lower_text.contains(rule["needle"])
                & rlike(text, rule["pattern"]),
            )

        matched_rules = let(lower(normalize_special_letters(text)), filter_rules)
        return when(matches_any_term(text, [taxonomy]), matched_rules).otherwise(
            _rule_array([], stage)
        )

    skill_rules = _rule_array(taxonomy.skill_rules, "skill")
    matched_rules = concat(
        match_text_rules(col(SEARCHED_TITLE), "title"),
        F.filter(skill_rules, lambda rule: array_contains("skills", rule["term"])),
        match_text_rules(col(SEARCHED_TAGS), "tags"),
    )
    return transform(matched_rules, lambda rule: rule["hit"])


def _rule_array(rules: list[LabelRule], stage: str) -> Column:
    entries = [
        {
            "hit": {"stage": stage, "rule_id": rule.rule_id, "label": rule.label},
            "term": rule.term,
            "needle": Term.parse(rule.term).needle.lower(),
            "pattern": Term.parse(rule.term).pattern,
        }
        for rule in rules
    ]
    schema = (
        f"array<struct<hit {_HIT_SCHEMA}, term string, needle string, pattern string>>"
    )
    return collection_literal(entries, schema)
