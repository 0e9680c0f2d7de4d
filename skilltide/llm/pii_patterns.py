"""Patterns for PII in standard formats, and a validator for each PII kind.

Matches are leftmost and do not overlap within a kind. A match that fails validation is discarded
without retrying. Each pattern is written to run in linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT_SIGN = re.compile(r"\w ?(?:@|[\[(]at[\])]) ?\w", re.IGNORECASE)


class Span(NamedTuple):
    """A PII match of one of :data:`KINDS`, covering code points ``[start, end)``."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the spans of standard-format PII in a text, ordered by kind and then position."""
    spans = list(_find_emails(text))
    for kind, pattern in _NUMBER_PATTERNS.items():
        matches = pattern.finditer(text)
        spans += [
            Span(kind, *match.span())
            for match in matches
            if _VALIDATORS[kind](match[0])
        ]
    return spans


def is_plausible(text: str, span: Span) -> bool:
    """Return whether a span in any format lies on word boundaries and is valid for its kind.

    This prevents false positives on digits embedded in a key or a hash.
    """
    kind, start, end = span
    value = text[start:end]
    adjacent_chars = text[max(start - 1, 0) : start] + text[end : end + 1]
    if (
        any(map(str.isalnum, adjacent_chars))
        or kind != "email"
        and any(map(str.isalpha, value))
    ):
        return False
    return _VALIDATORS[kind](value)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first and then the local part before it, to avoid rescanning words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _passes_luhn_check(value: str) -> bool:
    number = _extract_digits(value)
    if not 16 <= len(number) <= 19:
        return False
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(number)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: _AT_SIGN.search(value) is not None,
    "ip": _is_ip,
    "card": _passes_luhn_check,
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
}
