"""The term syntax used in rules, and its translation to Java regular expressions.

* Matching is case-insensitive unless the term starts with ``=``.
* ``|`` at either end forbids an adjacent word character on that side.
* ``~`` matches at most one whitespace character, ``%`` one or more, and ``@`` one digit.
* Any other character, including a space, matches literally.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import product

from skilltide.functions.text import WHITE_SPACE, WORD_CHARACTERS

# U+10000 already matches as a letter. Including it literally makes Java's lookbehind step by whole
# code points, which it does only in patterns that contain a supplementary (non-BMP) character.
WORD_START = f"(?<![\U00010000{WORD_CHARACTERS}])"
_WORD_END = f"(?![{WORD_CHARACTERS}])"
_WILDCARDS = {"~": f"{WHITE_SPACE}?", "%": f"{WHITE_SPACE}+", "@": r"\p{Nd}"}
_WHOLE_WORD = re.compile(r"(?<=[^\w@])[A-Za-z0-9_]+(?=[^\w@])")
_MAX_STRING_LENGTH = 2**30


@dataclass(frozen=True)
class Term:
    """A parsed term: its body plus case-sensitivity and word-boundary flags."""

    body: str
    exact_case: bool
    starts_word: bool
    ends_word: bool

    @classmethod
    def parse(cls, raw_term: str) -> Term:
        """Parse a term string, converting its ``=`` and ``|`` markers to flags."""
        without_case_marker = raw_term.removeprefix("=")
        rest = without_case_marker.removeprefix("|")
        body = rest.removesuffix("|")
        return cls(
            body,
            without_case_marker != raw_term,
            rest != without_case_marker,
            body != rest,
        )

    @property
    def pattern(self) -> str:
        """The term as a self-contained Java regex."""
        return f"(?:{_case_flags(self.exact_case)}{''.join(self.atoms())})"

    @property
    def is_plain_word(self) -> bool:
        """Whether a lookup in a text's lowercase tokens is sufficient to match the term."""
        return not self.exact_case and self.needed_words == [(self.body.lower(),)]

    @property
    def needed_words(self) -> list[tuple[str, ...]]:
        """Sets of lowercase ASCII tokens; a matching text contains all tokens of at least one set.

        There is one set per combination of the term's optional spaces. A set may be empty.
        """
        first, *rest = (
            f"{' ' * self.starts_word}{self.body}{' ' * self.ends_word}".split("~")
        )
        variants = (
            "".join(parts) for parts in product([first], *([p, f" {p}"] for p in rest))
        )
        return [
            tuple(word.lower() for word in _WHOLE_WORD.findall(variant))
            for variant in variants
        ]

    @property
    def needle(self) -> str:
        """The longest literal ASCII substring of the body, possibly empty."""
        return max(re.split(r"[~%@]|[^\x00-\x7f]", self.body), key=len)

    def atoms(self) -> list[str]:
        """Return the regex atoms, one per character or word boundary."""
        return [
            *[WORD_START] * self.starts_word,
            *(
                _WILDCARDS.get(character) or re.escape(character)
                for character in self.body
            ),
            *[_WORD_END] * self.ends_word,
        ]


def any_term_pattern(raw_terms: Iterable[str]) -> str:
    """Build a regex that matches any of the given terms."""
    atoms_by_case: dict[bool, list[list[str]]] = defaultdict(list)
    for term in map(Term.parse, raw_terms):
        atoms_by_case[term.exact_case].append(term.atoms())
    alternatives = [
        _case_flags(exact_case) + _build_trie_alternation(terms)
        for exact_case, terms in atoms_by_case.items()
    ]
    return "|".join(alternatives) or "(?!)"


def guarded_pattern(
    raw_term: str, not_after: Iterable[str] = (), not_before: Iterable[str] = ()
) -> str:
    """Build a regex for a term with negative lookarounds for ``not_after`` and ``not_before``."""
    term = Term.parse(raw_term)
    lookbehind = "".join(
        f"(?<!{_bounded_lookbehind_pattern(Term.parse(entry))})" for entry in not_after
    )
    lookahead = "".join(f"(?!{Term.parse(entry).pattern})" for entry in not_before)
    if not re.match("[A-Za-z0-9]", term.body):
        return lookbehind + term.pattern + lookahead
    # Lookbehind is slow, so defer it until the term's first character has matched.
    first, *rest = replace(term, starts_word=False).atoms()
    lookbehind += WORD_START * term.starts_word
    return f"{_case_flags(term.exact_case)}{first}(?<={lookbehind}(?s:.)){''.join(rest)}{lookahead}"


def _case_flags(case_sensitive: bool) -> str:
    return "(?-iu)" if case_sensitive else "(?iu)"


def _build_trie_alternation(sequences: list[list[str]]) -> str:
    """Build a regex alternation with common prefixes factored out, so each is tried only once."""
    suffixes: dict[str, list[list[str]]] = defaultdict(list)
    for atoms in sequences:
        suffixes[atoms[0] if atoms else ""].append(atoms[1:])
    branches = [
        first + _build_trie_alternation(rest) if first else ""
        for first, rest in suffixes.items()
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _bounded_lookbehind_pattern(term: Term) -> str:
    """Bound the regex's match length, as Java lookbehind requires, at a limit no input reaches."""
    max_repetitions = _MAX_STRING_LENGTH // max(term.body.count("%"), 1)
    return term.pattern.replace(
        _WILDCARDS["%"], f"{WHITE_SPACE}{{1,{max_repetitions}}}"
    )
