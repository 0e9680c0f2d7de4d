"""From the HTML of a description to its plain text, with built-in functions only."""

from __future__ import annotations

import html
from collections import defaultdict
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from skilltide.functions.columns import collection_literal, let

# An unclosed "<" is matched with the rest of the text and put back, so that a text full of them is
# scanned once instead of once for each.
_TAG_OR_UNCLOSED_REST = r"<(?:[^>]+>|(?=[^>]*\z)(?<=(<))([^>]*))"

# Eight digits are already beyond Unicode, so any further ones are skipped rather than read.
_NUMERIC_ENTITY_PATTERN = (
    r"\A#(?:0*([0-9]{1,8})[0-9]*|[xX]0*([0-9a-fA-F]{1,8})[0-9a-fA-F]*);?"
)
_MAX_CODE_POINT = 0x10FFFF
_SURROGATE_RANGE = (0xD800, 0xDFFF)


def strip_html(markup: Column) -> Column:
    """Replace each ``<...>`` span by a space and trim spaces; nothing else is touched."""
    return trim(regexp_replace(markup, _TAG_OR_UNCLOSED_REST, "$1$2 "))


def decode_entities(text: Column) -> Column:
    """Decode HTML5 character entities once, as ``html.unescape`` does; unknown ones stay."""

    def decoded(piece: Column, place: Column) -> Column:
        entity = when(piece.startswith("#"), _decode_numeric_entity(piece)).otherwise(
            _decode_named_entity(piece)
        )
        return when(place == 0, piece).otherwise(
            coalesce(entity, concat(lit("&"), piece))
        )

    return array_join(transform(split(text, "&"), decoded), "")


def _decode_named_entity(piece: Column) -> Column:
    """What follows an ampersand, with the entity name at its start decoded; null without one."""
    legacy = {name: value for name, value in html5.items() if not name.endswith(";")}
    longest_legacy_name = "|".join(sorted(legacy, key=len, reverse=True))

    def with_semicolon(name: Column) -> Column:
        return concat(_lookup_entity(name), substr(piece, length(name) + 1))

    def without_semicolon(name: Column) -> Column:
        characters = try_element_at(
            collection_literal(legacy, "map<string, string>"), name
        )
        return concat(characters, substr(piece, length(name) + 1))

    return coalesce(
        let(regexp_extract(piece, r"\A[A-Za-z0-9]+;", 0), with_semicolon),
        let(
            regexp_extract(piece, rf"\A(?:{longest_legacy_name})", 0), without_semicolon
        ),
    )


def _lookup_entity(name: Column) -> Column:
    """What an entity name stands for, or null.

    A map of two thousand names would be slow to ship and to search, so the names that share an
    initial are one text, such as `` apos;=' amp;=&``. It is searched from the end, and that is
    where the legacy names go, which are by far the most used.
    """
    by_initial: dict[str, str] = defaultdict(str)
    for known in sorted(html5, key=lambda known: known.removesuffix(";") in html5):
        if known.endswith(";"):
            by_initial[known[0]] += f" {known}={html5[known]}"
    entries = try_element_at(
        collection_literal(by_initial, "map<string, string>"), name.substr(1, 1)
    )
    entry = concat(lit(" "), name, lit("="))
    # For an unknown name nothing is cut off, and the leading space leaves an empty value.
    from_value = call_function("substring_index", entries, entry, lit(-1))
    return let(
        substring_index(from_value, " ", 1), lambda value: when(value != "", value)
    )


def _decode_numeric_entity(piece: Column) -> Column:
    """What follows an ampersand, with the number at its start decoded; null without one."""
    decimal, hexadecimal = (
        regexp_extract(piece, _NUMERIC_ENTITY_PATTERN, group) for group in (1, 2)
    )
    number = coalesce(
        decimal.try_cast("bigint"), conv(hexadecimal, 16, 10).try_cast("bigint")
    )
    irregular = collection_literal(
        _build_numeric_entity_overrides(), "map<string, string>"
    )

    def character(code: Column) -> Column:
        invalid = code.between(*_SURROGATE_RANGE) | (code > _MAX_CODE_POINT)
        after_byte_order_mark = concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))
        return coalesce(
            when(invalid, "\N{REPLACEMENT CHARACTER}"),
            try_element_at(irregular, code.cast("string")),
            decode(unhex(after_byte_order_mark), "UTF-32"),
        )

    return concat(
        let(number, character), regexp_replace(piece, _NUMERIC_ENTITY_PATTERN, "")
    )


def _build_numeric_entity_overrides() -> dict[str, str]:
    """The control codes and noncharacters, which do not simply stand for themselves."""
    plane_ends = (
        plane * 0x10000 + code for plane in range(17) for code in (0xFFFE, 0xFFFF)
    )
    codes = (*range(0x20), *range(0x7F, 0xA0), *range(0xFDD0, 0xFDF0), *plane_ends)
    return {str(code): html.unescape(f"&#{code};") for code in codes}
