"""Suggest false-positive guards from the words adjacent to skill matches, and measure their impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from skilltide.functions.columns import collection_literal
from skilltide.functions.terms import WORD_START
from skilltide.functions.text import WORD_CHARACTERS
from skilltide.operators.enrich import with_matching_text
from skilltide.operators.tagging import inspect_occurrences
from skilltide.rules import SkillDictionary
from skilltide.sources.scratch import materialize

_LETTER = f"[{WORD_CHARACTERS}]"
_GAP = f"[^{WORD_CHARACTERS}]"
_NO_WORD = ""


def find_guard_candidates(
    postings: DataFrame, dictionary: SkillDictionary, min_postings: int = 5
) -> DataFrame:
    """Count postings per skill, side and adjacent word, and how many a guard would exclude.

    A posting is ``lone`` if it has no other skill in the same category, as is typical of false
    positives. Review adjacent words whose ``lone_share`` is far above the skill's baseline.
    """
    occurrences = inspect_occurrences(
        with_matching_text(postings), dictionary, _extract_adjacent_words
    )
    categories = collection_literal(dictionary.categories, "map<string, string>")
    skill = col("skill")
    same_category_skills = F.filter(
        "skills", lambda other: categories[other] == categories[skill]
    )
    skill_contexts = F.filter("findings", lambda finding: finding["skill"] == skill)[
        "found"
    ]
    per_skill = occurrences.withColumn("skill", explode("skills")).select(
        "skill",
        (size(same_category_skills) == 1).alias("lone"),
        *(
            array_distinct(flatten(skill_contexts[side])).alias(side)
            for side in ("before", "after")
        ),
    )
    with_baseline = per_skill.withColumn("any", lit([_NO_WORD]))
    adjacent_words = with_baseline.unpivot(
        ["skill", "lone"], ["before", "after", "any"], "side", "words"
    )
    adjacent_words = adjacent_words.withColumn("word", explode("words"))
    counts = adjacent_words.groupBy("skill", "side", "word").agg(
        count("*").alias("postings"),
        count_if(size("words") == 1).alias("lost_postings"),
        (count_if("lone") / count("*")).alias("lone_share"),
    )
    counts = materialize(counts.filter(col("postings") >= min_postings), "neighbours")
    baselines = counts.filter("side = 'any'").selectExpr(
        "skill", "lone_share AS skill_lone_share"
    )
    return counts.filter(col("word") != _NO_WORD).join(broadcast(baselines), "skill")


def _extract_adjacent_words(pattern: str) -> Column:
    """Extract the nearest whole words ``before`` and ``after`` each match, or "" if there is none."""
    text = col("matching_text")
    match_regex = f"(?:{pattern})"
    match_lookahead = (
        f"(?={_GAP}*?{match_regex}|{_GAP}*+{_LETTER}+?(?={_LETTER}){match_regex})"
    )
    before_regex = f"{WORD_START}({_LETTER}++){match_lookahead}"
    after_regex = f"(?={match_regex}(?>{WORD_START}|{_LETTER}*+){_GAP}*+({_LETTER}*+))"

    def extract_words(regex: str) -> Column:
        return transform(
            regexp_extract_all(text, lit(regex), 1), lambda word: lower(word)
        )

    start_sentinel = when(text.rlike(rf"\A{match_lookahead}"), _NO_WORD)
    return struct(
        array_compact(array_append(extract_words(before_regex), start_sentinel)).alias(
            "before"
        ),
        extract_words(after_regex).alias("after"),
    )
