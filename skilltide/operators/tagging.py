"""Find the dictionary's skills in a text column, with built-in functions only.

Trying every pattern on every description would scan each text once per term. Instead a text is
split into words once. Most terms are plain words and are settled by that alone; a pattern runs
only on the few texts that hold the words which its term cannot do without.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    arrays_overlap,
    col,
    concat,
    flatten,
    inline,
    lit,
    lower,
    struct,
    transform,
    try_element_at,
    when,
)

from skilltide.functions.columns import (
    all_of,
    any_of,
    built_once,
    collection_literal,
    with_column_no_pushdown,
)
from skilltide.functions.terms import Term, guarded_pattern
from skilltide.functions.text import normalize_special_letters, words
from skilltide.rules import SkillDictionary, SkillRule

GUARD_OUTCOME_SCHEMA = (
    "skill string, bare boolean, clean boolean, accepted boolean, found boolean"
)

_WORDS, _FOUND = "_words", "_found"


def tag_skills(
    rows: DataFrame,
    dictionary: SkillDictionary,
    text: str = "matching_text",
    output: str = "skills",
) -> DataFrame:
    """Add the skills found in a non-null ``text`` column, once each and in dictionary order."""
    searched = _with_independent_skills(rows, dictionary, text)
    tagged = with_column_no_pushdown(searched, output, _all_skills(dictionary, text))
    return tagged.drop(_WORDS, _FOUND)


def evaluate_guards(
    rows: DataFrame, dictionary: SkillDictionary, text: str = "matching_text"
) -> DataFrame:
    """One row per text and ambiguous ``skill``, saying how far its term got.

    It is ``bare`` if it occurs, ``clean`` if its guards let an occurrence through, and ``accepted``
    if it is also vouched for where it must be. The skill is ``found`` by that or any other term.
    """

    def outcome(rule: SkillRule) -> Column:
        bare = _matches_term(
            text, Term.parse(rule.guarded_term), guarded_pattern(rule.guarded_term)
        )
        accepted = _is_accepted(text, rule)
        return struct(
            lit(rule.skill),
            bare,
            _matches_guarded_term(text, rule),
            accepted,
            has_any_skill(col(_FOUND), [rule.skill]) | accepted,
        )

    outcomes = array(*map(outcome, dictionary.guarded)).cast(
        f"array<struct<{GUARD_OUTCOME_SCHEMA}>>"
    )
    searched = with_column_no_pushdown(
        _with_independent_skills(rows, dictionary, text), "outcomes", outcomes
    )
    return searched.select(*rows.columns, inline("outcomes"))


def inspect_occurrences(
    rows: DataFrame,
    dictionary: SkillDictionary,
    inspect: Callable[[str], Column],
    text: str = "matching_text",
) -> DataFrame:
    """Add ``skills``, and ``findings``: a ``(skill, found)`` for each term that gave its skill.

    ``found`` is what ``inspect`` makes of the pattern for the term's occurrences that count.
    """

    def finding(skill: str, counts: Column, pattern: str) -> Column:
        entry = struct(lit(skill).alias("skill"), inspect(pattern).alias("found"))
        return when(counts, entry)

    # An entry that never counts gives the list its type, even if the dictionary has no terms.
    findings = [finding("", lit(False), "")]
    for rule in dictionary:
        for notation in rule.terms:
            pattern = guarded_pattern(notation)
            occurs = _matches_term(text, Term.parse(notation), pattern)
            findings.append(finding(rule.skill, occurs, pattern))
        if rule.guarded_term is not None:
            pattern = guarded_term_pattern(rule)
            findings.append(finding(rule.skill, _is_accepted(text, rule), pattern))
    tagged = _with_independent_skills(rows, dictionary, text).withColumn(
        "skills", _all_skills(dictionary, text)
    )
    inspected = with_column_no_pushdown(
        tagged, "findings", array_compact(array(*findings))
    )
    return inspected.drop(_WORDS, _FOUND)


def has_any_skill(skills: Column, wanted: Iterable[str]) -> Column:
    """Whether a list of skills holds one of ``wanted``; a null list holds none."""
    return arrays_overlap(
        skills, collection_literal(list(wanted), "array<string>")
    ).eqNullSafe(True)


def guarded_term_pattern(rule: SkillRule) -> str:
    """A pattern for the occurrences of a rule's ambiguous term that its guards let through."""
    return guarded_pattern(rule.guarded_term, rule.not_after, rule.not_before)


def _with_independent_skills(
    rows: DataFrame, dictionary: SkillDictionary, text: str
) -> DataFrame:
    with_words = rows.withColumn(_WORDS, _extract_relevant_words(dictionary, text))
    return with_words.withColumn(_FOUND, _independent_skills(dictionary, text))


@built_once
def _extract_relevant_words(dictionary: SkillDictionary, text: str) -> Column:
    """The words of the text that some term needs, in lower case."""
    notations = [notation for rule in dictionary for notation in rule.terms]
    notations += [rule.guarded_term for rule in dictionary.guarded]
    word_sets = (
        each for notation in notations for each in Term.parse(notation).needed_words
    )
    needed = sorted(set().union(*word_sets))
    found = F.filter(
        words(normalize_special_letters(col(text))),
        lambda word: lower(word).isin(needed),
    )
    return transform(found, lambda word: lower(word))


@built_once
def _independent_skills(dictionary: SkillDictionary, text: str) -> Column:
    """The skills that need no other skill to vouch for them, among repeats and nulls."""
    skills_of_word: dict[str, list[str]] = defaultdict(list)
    by_pattern = []
    for rule in dictionary:
        for notation in rule.terms:
            term = Term.parse(notation)
            if term.is_plain_word:
                skills_of_word[term.body.lower()].append(rule.skill)
            else:
                found = _matches_term(text, term, guarded_pattern(notation))
                by_pattern.append(when(found, rule.skill))
        if rule.guarded_term is not None and not rule.needs_any:
            by_pattern.append(when(_matches_guarded_term(text, rule), rule.skill))

    lookup = collection_literal(skills_of_word, "map<string, array<string>>")
    by_word = transform(_WORDS, lambda word: try_element_at(lookup, word))
    return concat(flatten(array_compact(by_word)), array(*by_pattern))


@built_once
def _all_skills(dictionary: SkillDictionary, text: str) -> Column:
    dependent = [rule for rule in dictionary.guarded if rule.needs_any]
    vouched_for = array(
        *(when(_is_accepted(text, rule), rule.skill) for rule in dependent)
    )
    in_order = collection_literal(dictionary.names, "array<string>")
    return array_intersect(in_order, concat(_FOUND, vouched_for))


def _is_accepted(text: str, rule: SkillRule) -> Column:
    clean = _matches_guarded_term(text, rule)
    return (
        clean & has_any_skill(col(_FOUND), rule.needs_any) if rule.needs_any else clean
    )


def _matches_guarded_term(text: str, rule: SkillRule) -> Column:
    return _matches_term(
        text, Term.parse(rule.guarded_term), guarded_term_pattern(rule)
    )


def _matches_term(text: str, term: Term, pattern: str) -> Column:
    """Whether the pattern for a term matches, asked only if the cheaper checks leave it open."""
    possible = any_of(
        all_of(array_contains(_WORDS, word) for word in needed)
        for needed in term.needed_words
    )
    if term.exact_case:
        possible &= col(text).contains(term.needle)
    return possible & col(text).rlike(pattern)
