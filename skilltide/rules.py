"""Manually maintained rules: the skill dictionary and the two label taxonomies.

Rules are configuration. They are loaded once, checked against a size limit and compiled into column
expressions, so any aggregation or broadcast with one row per skill or label has a bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from skilltide.sources.constants import create_literal_df

MAX_SKILLS = 2_000
MAX_LABEL_RULES = 20_000

DOMAIN = "domain"
BROAD_FIELD = "broad_field"
NO_DOMAIN = "other/uncategorized"
NO_FIELD = "Other"
FALLBACKS = {DOMAIN: NO_DOMAIN, BROAD_FIELD: NO_FIELD}
TAXONOMIES = tuple(FALLBACKS)


@dataclass(frozen=True)
class SkillRule:
    """Text matching rule for one skill, in the syntax of :mod:`skilltide.functions.terms`.

    A match on any of ``terms`` is sufficient. ``guarded_term`` is ambiguous: a match is rejected
    immediately after a ``not_after`` term or immediately before a ``not_before`` term. If
    ``needs_any`` is set, the match counts only when one of those skills occurs in the same text.
    """

    skill: str
    category: str
    skill_order: int
    terms: tuple[str, ...] = ()
    guarded_term: str | None = None
    not_after: tuple[str, ...] = ()
    not_before: tuple[str, ...] = ()
    needs_any: tuple[str, ...] = ()

    @classmethod
    def from_fields(cls, fields: Mapping[str, Any]) -> SkillRule:
        """Create a rule from a table row or a JSON object."""
        list_fields = ("terms", "not_after", "not_before", "needs_any")
        return cls(
            **{**fields, **{name: _drop_nulls(fields[name]) for name in list_fields}}
        )


@dataclass(frozen=True)
class SkillDictionary:
    """Ordered skill rules. Their order determines the order of a posting's extracted skills."""

    rules: tuple[SkillRule, ...]

    @classmethod
    def of(cls, rules: Iterable[SkillRule]) -> SkillDictionary:
        """Deduplicate the rules by skill, keeping the last occurrence, and sort them."""
        by_skill = {rule.skill: rule for rule in rules}
        if len(by_skill) > MAX_SKILLS:
            raise ValueError(f"a skill dictionary may hold at most {MAX_SKILLS} skills")
        return cls(
            tuple(sorted(by_skill.values(), key=lambda r: (r.skill_order, r.skill)))
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> SkillDictionary:
        """Load a table whose columns are the fields of :class:`SkillRule`."""
        rows = _collect_bounded(df, MAX_SKILLS, "skill dictionary")
        return cls.of(SkillRule.from_fields(row.asDict()) for row in rows)

    def __iter__(self) -> Iterator[SkillRule]:
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)

    @property
    def names(self) -> list[str]:
        """The skill names, in dictionary order."""
        return [rule.skill for rule in self.rules]

    @property
    def categories(self) -> dict[str, str]:
        """A mapping from skill name to category."""
        return {rule.skill: rule.category for rule in self.rules}

    @property
    def guarded(self) -> list[SkillRule]:
        """The rules that have an ambiguous term."""
        return [rule for rule in self.rules if rule.guarded_term is not None]

    def revised_by(self, drafts: SkillDictionary) -> SkillDictionary:
        """Return a new dictionary with the draft rules upserted by skill name."""
        return SkillDictionary.of([*self, *drafts])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(skill, category)`` rows for publishing; the match terms stay private."""
        rows = [{"skill": rule.skill, "category": rule.category} for rule in self.rules]
        return create_literal_df(spark, rows, "skill string, category string")


@dataclass(frozen=True)
class LabelRule:
    """A rule mapping a search term (kind ``text``) or skill name (kind ``skill``) to a label."""

    rule_id: int
    kind: str
    priority: int
    label: str
    term: str


@dataclass(frozen=True)
class Taxonomy:
    """A label column, its fallback value and its rules in order of precedence."""

    name: str
    fallback: str
    rules: tuple[LabelRule, ...]

    @classmethod
    def of(
        cls, name: str, rules: Iterable[LabelRule], fallback: str | None = None
    ) -> Taxonomy:
        """Sort the rules by priority, then ID. Only custom taxonomies require ``fallback``."""
        sorted_rules = sorted(rules, key=lambda rule: (rule.priority, rule.rule_id))
        return cls(name, fallback or FALLBACKS[name], tuple(sorted_rules))

    @property
    def text_rules(self) -> list[LabelRule]:
        """The rules matched against a posting's title and tags."""
        return [rule for rule in self.rules if rule.kind == "text"]

    @property
    def skill_rules(self) -> list[LabelRule]:
        """The rules matched against a posting's skills."""
        return [rule for rule in self.rules if rule.kind == "skill"]


@dataclass(frozen=True)
class Rulebook:
    """The skill dictionary and taxonomies used to tag and label postings."""

    skills: SkillDictionary
    domain: Taxonomy
    broad_field: Taxonomy

    @classmethod
    def from_json(cls, text: str) -> Rulebook:
        """Deserialize a rulebook from the output of :meth:`to_json`."""
        sections = {
            name: section["rules"] for name, section in json.loads(text).items()
        }
        return cls(
            SkillDictionary.of(map(SkillRule.from_fields, sections["skills"])),
            *(
                Taxonomy.of(name, (LabelRule(**r) for r in sections[name]))
                for name in TAXONOMIES
            ),
        )

    def to_json(self) -> str:
        """Serialize all rules to JSON, for storage alongside the results they produced."""
        return json.dumps(asdict(self))

    @property
    def taxonomies(self) -> tuple[Taxonomy, Taxonomy]:
        """The domain and broad field taxonomies, in that order."""
        return (self.domain, self.broad_field)

    def taxonomy(self, name: str) -> Taxonomy:
        """Return the taxonomy for the given label column name."""
        return {taxonomy.name: taxonomy for taxonomy in self.taxonomies}[name]

    def revised_by(self, drafts: SkillDictionary) -> Rulebook:
        """Return a copy with the draft skill rules upserted and the label rules unchanged."""
        return replace(self, skills=self.skills.revised_by(drafts))


def load_taxonomies(df: DataFrame) -> dict[str, Taxonomy]:
    """Load a table of :class:`LabelRule` fields plus ``taxonomy``, keyed by taxonomy name."""
    rules: dict[str, list[LabelRule]] = {name: [] for name in TAXONOMIES}
    for row in _collect_bounded(df, MAX_LABEL_RULES, "label rule table"):
        if row.taxonomy not in rules:
            raise ValueError(
                f"rule {row.rule_id} names the unknown taxonomy {row.taxonomy!r}"
            )
        rule = LabelRule(row.rule_id, row.kind, row.priority, row.label, row.term)
        rules[row.taxonomy].append(rule)
    return {name: Taxonomy.of(name, rules[name]) for name in TAXONOMIES}


def _collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"a {description} may hold at most {max_rows} rows")
    return rows


def _drop_nulls(values: list[str | None] | None) -> tuple[str, ...]:
    return tuple(value for value in values or () if value is not None)
