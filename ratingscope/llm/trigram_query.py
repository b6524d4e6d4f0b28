"""Derive the trigrams that a text must contain to match a regular expression.

Follows R. Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false
positives but never false negatives. Trigrams are lowercase.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_syntax

_MAX_EXACT_STRINGS = 16
_MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class AllOf:
    """AND query: matches a text that satisfies every subquery."""

    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches a text that satisfies at least one subquery."""

    parts: tuple["Query", ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())

# The exact set of strings a subpattern can match, or a trigram query if that set is unknown.
_MatchInfo = frozenset[str] | Query
_EMPTY = frozenset([""])


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regex, or return `MATCH_ALL` if no required trigram is found."""
    try:
        return _as_query(_analyse_sequence(regex_syntax.parse(pattern)))
    except re.error:
        # Java-only syntax is still valid, but cannot be used to narrow the search.
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _analyse_sequence(items: Iterable[tuple]) -> _MatchInfo:
    exact_strings, conjuncts = _EMPTY, []
    for opcode, argument in items:
        info = _analyse_item(opcode.name, argument)
        is_exact = isinstance(info, frozenset)
        if is_exact and len(exact_strings) * len(info) <= _MAX_EXACT_STRINGS:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info
            )
        else:
            conjuncts += [exact_strings] if is_exact else [exact_strings, info]
            exact_strings = info if is_exact else _EMPTY
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_item(opcode: str, argument) -> _MatchInfo:
    match opcode:
        case "LITERAL":
            return _analyse_code_points([argument])
        case "IN":
            return _analyse_character_class(argument)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _EMPTY
        case "SUBPATTERN":
            return _analyse_sequence(argument[-1])
        case "BRANCH":
            branches = [_analyse_sequence(branch) for branch in argument[1]]
            if all(isinstance(branch, frozenset) for branch in branches):
                return frozenset().union(*branches)
            return _any_of(map(_as_query, branches))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _analyse_repeat(*argument)
    return MATCH_ALL


def _analyse_repeat(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> _MatchInfo:
    body_info = _analyse_sequence(body)
    if min_count == 0:
        return (
            body_info | _EMPTY
            if max_count == 1 and isinstance(body_info, frozenset)
            else MATCH_ALL
        )
    unrolled = _analyse_sequence(list(body) * min(min_count, 3))
    return unrolled if min_count == max_count <= 3 else _as_query(unrolled)


def _analyse_character_class(members: list[tuple]) -> _MatchInfo:
    literals = [value for opcode, value in members if opcode.name == "LITERAL"]
    ranges = [value for opcode, value in members if opcode.name == "RANGE"]
    if ord("[") in literals:
        raise re.error("Java reads this as a nested class")
    if len(literals) + len(ranges) < len(members):
        return MATCH_ALL
    return _analyse_code_points(
        literals + [code for low, high in ranges for code in range(low, high + 1)]
    )


def _analyse_code_points(code_points: list[int]) -> _MatchInfo:
    """Enumerate only printable ASCII, which is single-byte and has context-independent case folding."""
    if len(code_points) > _MAX_CLASS_SIZE or not all(
        32 <= code < 127 for code in code_points
    ):
        return MATCH_ALL
    return frozenset(chr(code).lower() for code in code_points)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in sorted(known)
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else AnyOf(parts)
