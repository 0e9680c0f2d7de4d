"""Clean, normalize and tokenize posting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    when,
    zip_with,
)

from skilltide.functions.columns import any_of, let

WHITE_SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

_COLLAPSIBLE_WHITE_SPACE = f"{WHITE_SPACE}(?:{WHITE_SPACE}+|(?<! ))"
_INVISIBLE_CHARACTERS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
)


def strip_invisible(text: Column) -> Column:
    """Remove invisible characters that would otherwise split a word."""
    return _translate_if_present(text, _INVISIBLE_CHARACTERS, "")


def join_tags(tags: Column) -> Column:
    """Join the non-null tags with spaces; null if the array is null."""
    return array_join(tags, " ")


def matching_text(*columns: Column) -> Column:
    """Build the text for rule matching by joining non-null columns with spaces. Never null."""
    return strip_invisible(concat_ws(" ", *columns))


def fold(text: Column) -> Column:
    """Lowercase ``text``, then collapse and trim whitespace; null if it is blank."""
    collapsed = trim(regexp_replace(lower(text), _COLLAPSIBLE_WHITE_SPACE, " "))
    return when(~is_blank(text), collapsed)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{WHITE_SPACE}*+\z")


def normalize_special_letters(text: Column) -> Column:
    """Replace dotted capital I, dotless i and long s with the ASCII letters they match in a regex.

    Comparing the lowercased result to ASCII is then equivalent to a case-insensitive regex match.
    """
    return _translate_if_present(text, "İıſ", "iis")


def words(text: Column) -> Column:
    """Tokenize ``text`` into maximal runs of letters, numbers and underscores, in order."""
    # Listing a-z first avoids the slower Unicode category lookup for most characters.
    return regexp_extract_all(text, lit(f"[a-z[{WORD_CHARACTERS}]]+"), 0)


def build_bigrams(tokens: Column) -> Column:
    """Build space-separated bigrams from adjacent tokens, skipping pairs that contain a null."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    return array_compact(bigrams)


def _translate_if_present(text: Column, characters: str, replacements: str) -> Column:
    """Apply ``translate``, which is slow, only to the few strings that it would change."""

    def translate(value: Column) -> Column:
        has_match = any_of(value.contains(character) for character in characters)
        return when(has_match, F.translate(value, characters, replacements)).otherwise(
            value
        )

    return let(text, translate)
