"""Character-by-character reference implementation of the text rules, without regexes or optimizations."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator, Sequence
from typing import Any

from skilltide.rules import SkillDictionary, SkillRule, Taxonomy


def find_occurrences(term: str, text: str) -> set[tuple[int, int]]:
    """Return the ``(start, end)`` span of every match of ``term`` in ``text``."""
    case_sensitive = term.startswith("=")
    pattern = term.removeprefix("=")
    body = pattern.removeprefix("|").removesuffix("|")

    def is_word_char(pos: int) -> bool:
        if not 0 <= pos < len(text):
            return False
        return text[pos] == "_" or unicodedata.category(text[pos])[0] in "LN"

    def iter_match_ends(remaining: str, pos: int) -> Iterator[int]:
        if not remaining:
            yield pos
            return
        pattern_char = remaining[0]
        text_char = text[pos : pos + 1]
        if pattern_char == "~":
            yield from iter_match_ends(remaining[1:], pos)
        if pattern_char == "%" and text_char.isspace():
            yield from iter_match_ends(remaining, pos + 1)
        if pattern_char in "~%":
            is_match = text_char.isspace()
        elif pattern_char == "@":
            is_match = text_char.isdecimal()
        else:
            is_match = (
                text_char == pattern_char
                or not case_sensitive
                and text_char.lower() == pattern_char.lower()
            )
        if is_match:
            yield from iter_match_ends(remaining[1:], pos + 1)

    return {
        (start, end)
        for start in range(len(text))
        if not (pattern.startswith("|") and is_word_char(start - 1))
        for end in iter_match_ends(body, start)
        if not (pattern.endswith("|") and is_word_char(end))
    }


def find_accepted_occurrences(
    text: str, rules: Sequence[SkillRule]
) -> dict[str, set[tuple[int, int]]]:
    """Map each skill found in ``text`` to its accepted match spans, in rule order."""

    def find_guarded_spans(rule: SkillRule) -> set[tuple[int, int]]:
        spans = find_occurrences(rule.guarded_term, text) if rule.guarded_term else ()
        return {
            (start, end)
            for start, end in spans
            if all(
                prefix_end != start
                for term in rule.not_after
                for _, prefix_end in find_occurrences(term, text)
            )
            if all(
                suffix_start != end
                for term in rule.not_before
                for suffix_start, _ in find_occurrences(term, text)
            )
        }

    spans_by_skill = {
        rule.skill: {
            span for term in rule.terms for span in find_occurrences(term, text)
        }
        for rule in rules
    }
    confirmed_skills = {
        rule.skill
        for rule in rules
        if spans_by_skill[rule.skill] or not rule.needs_any and find_guarded_spans(rule)
    }
    for rule in rules:
        if not rule.needs_any or confirmed_skills & set(rule.needs_any):
            spans_by_skill[rule.skill] |= find_guarded_spans(rule)
    return {skill: spans for skill, spans in spans_by_skill.items() if spans}


def find_skills(text: str, dictionary: SkillDictionary) -> list[str]:
    return list(find_accepted_occurrences(text, dictionary.rules))


def classify_posting(
    title: str, skills: Sequence[str], tags: str, taxonomy: Taxonomy
) -> tuple[str, str]:
    """Return the posting's label and the classification stage that assigned it."""
    stages = {
        "title": (
            rule for rule in taxonomy.text_rules if find_occurrences(rule.term, title)
        ),
        "skill": (rule for rule in taxonomy.skill_rules if rule.term in skills),
        "tags": (
            rule for rule in taxonomy.text_rules if find_occurrences(rule.term, tags)
        ),
    }
    matches = ((rule.label, stage) for stage, rules in stages.items() for rule in rules)
    return next(matches, (taxonomy.fallback, "fallback"))


def parsed(text: str | None) -> Any:
    """Parse a JSON string, returning ``None`` if it is invalid."""
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def to_bronze_string(value: Any) -> str | None:
    """Serialize a JSON value to the string format stored in Bronze."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def normalize_text(text: str | None) -> str | None:
    return " ".join((text or "").lower().split()) or None
