"""Discover candidate skills: unknown words that appear in the same contexts as known skills.

A word's slot is its context of previous and next token, with all of the posting's skills replaced
by one mask token. Slots such as "with _ or" and "<skill> _ ," mostly contain skills, so an unknown
word that occurs in many of them is likely a tool or alias missing from the dictionary.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from skilltide.functions.columns import collection_literal, let
from skilltide.functions.terms import Term
from skilltide.functions.text import WORD_CHARACTERS
from skilltide.operators.demand import count_skills
from skilltide.operators.joins import with_group_totals
from skilltide.operators.ranking import with_rank
from skilltide.rules import SkillDictionary
from skilltide.sources.scratch import materialize

# Matches a word (including C++ and C# suffixes), a list separator, or a double space from markup.
_TOKEN_PATTERN = rf"[{WORD_CHARACTERS}]+(?:\+\+|#)?|[,;:&/]| (?= \S)"
_SKILL_MASK = "<skill>"


def discover_terms(
    tagged_postings: DataFrame,
    dictionary: SkillDictionary,
    min_slots: int = 3,
    min_score: float = 0.2,
) -> DataFrame:
    """Return the out-of-dictionary words that meet both thresholds, ranked by descending score.

    ``score`` (0 to 1) is the mean share of known skills in the slots where the word occurs.
    ``slots`` counts those that mostly contain skills: one for a town after "based in", many for a
    tool. ``seen_with`` lists the top co-occurring skills, which suggest the word's category.
    ``spelling_of`` is the known skill it fuzzy-matches, if any.
    """
    alias_map = _build_alias_map(dictionary)
    tokens_df = materialize(
        tagged_postings.select(
            _tokenize_and_mask_skills(alias_map).alias("tokens"), "skills"
        ),
        "tokens",
    )
    candidates = _score_candidate_terms(tokens_df).filter(
        (col("slots") >= min_slots)
        & (col("score") >= min_score)
        & ~col("term").isin(list(alias_map))
    )
    terms = materialize(with_rank(candidates, [], [desc("score"), "term"]), "terms")
    return terms.join(_find_cooccurring_skills(tokens_df, terms), "term").select(
        "term",
        "score",
        "slots",
        "postings",
        "seen_with",
        _fuzzy_match_skill(col("term"), alias_map).alias("spelling_of"),
        "position",
    )


def _build_alias_map(dictionary: SkillDictionary) -> dict[str, str]:
    """Map each term variant, normalized to space-separated lowercase words, to its skill."""
    return {
        " ".join(
            re.findall(r"\w+(?:\+\+|#)?", body.replace("~", separator))
        ): rule.skill
        for rule in dictionary
        for body in (
            Term.parse(t).body.lower() for t in (*rule.terms, rule.guarded_term) if t
        )
        for separator in ("", " ")
    }


def _tokenize_and_mask_skills(alias_map: dict[str, str]) -> Column:
    """Tokenize a posting and mask the words of the skills it was tagged with."""
    words_by_skill: dict[str, list[str]] = defaultdict(list)
    for alias, skill in alias_map.items():
        words_by_skill[skill] += alias.split()
    lookup = collection_literal(words_by_skill, "map<string, array<string>>")
    skill_word_lists = transform("skills", lambda skill: try_element_at(lookup, skill))
    tokens = regexp_extract_all(lower("matching_text"), lit(_TOKEN_PATTERN), 0)

    def mask_tokens(skill_words: Column) -> Column:
        return transform(
            tokens,
            lambda token: when(
                array_contains(skill_words, token), _SKILL_MASK
            ).otherwise(token),
        )

    return let(flatten(array_compact(skill_word_lists)), mask_tokens)


def _score_candidate_terms(tokens_df: DataFrame) -> DataFrame:
    """Return ``(term, slots, score)`` for every unmasked word."""
    occurrences = tokens_df.select(
        "tokens", posexplode_outer("tokens").alias("place", "term")
    )
    neighbours = (
        nvl(get("tokens", col("place") + offset), lit(" ")) for offset in (-1, 1)
    )
    slot = concat_ws("|", *neighbours)
    slot_term_counts = occurrences.groupBy(slot.alias("slot"), "term").agg(
        count("*").alias("n")
    )
    slot_term_counts = materialize(slot_term_counts, "slots").filter(
        col("term").rlike(r"\p{L}")
    )

    is_skill = col("term") == _SKILL_MASK
    slot_stats = with_group_totals(
        slot_term_counts,
        "slot",
        spread_by="term",
        by_skills=(F.sum, when(is_skill, col("n")).otherwise(0)),
        by_all=(F.sum, col("n")),
    )
    # Add 1 to both denominators to down-weight slots and words with too few observations.
    score_sum = F.sum(col("n") * col("by_skills") / (col("by_all") + 1))
    candidate_groups = slot_stats.filter(~is_skill).groupBy("term")
    return candidate_groups.agg(
        count_if(col("by_skills") * 2 >= col("by_all")).alias("slots"),
        F.round(score_sum / (F.sum("n") + 1), 6).alias("score"),
    )


def _find_cooccurring_skills(
    tokens_df: DataFrame, terms: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each term's ``postings`` count and its top co-occurring skills (``seen_with``)."""
    posting_terms = tokens_df.select(
        "skills", explode(array_distinct("tokens")).alias("term")
    )
    counts = count_skills(posting_terms.join(terms, "term", "left_semi"), "term")
    skills = collect_list(when(isnotnull("skill"), struct(-col("n"), "skill")))
    return counts.groupBy("term").agg(
        F.max("n").alias("postings"),
        F.slice(sort_array(skills)["skill"], 1, top_n).alias("seen_with"),
    )


def _fuzzy_match_skill(term: Column, alias_map: dict[str, str]) -> Column:
    """Return the closest skill to ``term``, allowing one edit or a short suffix such as "js"."""
    entries = [
        {"word": alias.replace(" ", ""), "skill": skill}
        for alias, skill in alias_map.items()
        if len(alias) > 2
    ]

    def score_match(entry: Column) -> Column:
        edit_distance = levenshtein(term, entry["word"])
        is_typo = (edit_distance <= 1) & (length(term) > 4)
        has_suffix = (edit_distance <= 3) & term.startswith(entry["word"])
        return when(
            is_typo | has_suffix, struct(edit_distance, entry["skill"].alias("skill"))
        )

    known_aliases = collection_literal(
        entries, "array<struct<word string, skill string>>"
    )
    return array_min(transform(known_aliases, score_match))["skill"]
