"""Tests for loading, updating and validating rules."""

from __future__ import annotations

import pytest

from skilltide.dataset import SCHEMAS, Dataset
from skilltide.rules import MAX_SKILLS, SkillDictionary, SkillRule, load_taxonomies


def test_built_in_rules_match_sample_tables(spark, sample_dir, rules):
    def get_sorted_rules(taxonomy):
        return sorted(
            (rule.kind, rule.priority, rule.label, rule.term) for rule in taxonomy.rules
        )

    stored_rules = Dataset(spark, sample_dir).rules

    assert rules.skills == stored_rules.skills
    assert get_sorted_rules(rules.domain) == get_sorted_rules(stored_rules.domain)
    assert get_sorted_rules(rules.broad_field) == get_sorted_rules(
        stored_rules.broad_field
    )


def test_draft_rules_are_upserted_by_skill():
    current = SkillDictionary.of([SkillRule("B", "old", 1), SkillRule("C", "old", 2)])
    drafts = SkillDictionary.of([SkillRule("B", "new", 3), SkillRule("A", "new", 2)])

    revised = [(rule.skill, rule.category) for rule in current.revised_by(drafts)]

    assert revised == [("A", "new"), ("C", "old"), ("B", "new")]


def test_rejects_dictionary_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most"):
        SkillDictionary.from_table(spark.range(MAX_SKILLS + 1))


def test_rejects_rule_with_unknown_taxonomy(spark):
    rules_df = spark.createDataFrame(
        [(1, "domian", "text", 1, "x", "x")], SCHEMAS["label_rules"]
    )

    with pytest.raises(ValueError, match="domian"):
        load_taxonomies(rules_df)
