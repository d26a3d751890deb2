"""Derive from a regular expression a Boolean query over trigrams that every matching text satisfies (Cox, 2012).

Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves case-sensitive and case-insensitive patterns.
"""

import itertools
import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as node_kinds
from re import _parser as regex_parser

# A pattern segment whose exact string set would exceed this size is split into shorter segments.
MAX_EXACT_STRINGS = 12
# Larger character classes are not selective enough to justify reading their posting lists.
MAX_CLASS_MEMBERS = 6


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


Query = AllOf | AnyOf | bytes
ANY_TEXT = AllOf(())


def trigram_query(pattern: str) -> Query:
    """Build the trigram query for an ASCII-mode pattern. Return `ANY_TEXT` if no trigram is required."""
    return _as_query(_analyze_sequence(regex_parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    required = tuple(part for part in dict.fromkeys(parts) if part != ANY_TEXT)
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    choices = tuple(dict.fromkeys(parts))
    return (
        ANY_TEXT
        if ANY_TEXT in choices
        else choices[0] if len(choices) == 1 else AnyOf(choices)
    )


def _as_query(known: set[bytes] | Query) -> Query:
    """Convert a subpattern's exact string set to a trigram query. An existing query is returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(word[start : start + 3] for start in range(len(word) - 2))
        for word in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    segments, exact_set = [], {b""}
    for node_result in itertools.starmap(_analyze_node, nodes):
        if not isinstance(node_result, set):
            segments, exact_set = [*segments, exact_set, node_result], {b""}
        elif len(exact_set) * len(node_result) > MAX_EXACT_STRINGS:
            segments, exact_set = [*segments, exact_set], node_result
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in node_result
            }
    return _all_of(map(_as_query, [*segments, exact_set])) if segments else exact_set


def _analyze_node(kind: object, argument) -> set[bytes] | Query:
    match kind:
        case node_kinds.LITERAL:
            return {_to_lowercase_bytes(argument)}
        case node_kinds.IN:
            return _analyze_character_class(argument)
        case node_kinds.AT | node_kinds.ASSERT | node_kinds.ASSERT_NOT:
            return {b""}
        case node_kinds.SUBPATTERN:
            _, added_flags, _, subpattern = argument
            return (
                ANY_TEXT if added_flags & re.UNICODE else _analyze_sequence(subpattern)
            )
        case node_kinds.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            all_exact = all(isinstance(branch, set) for branch in branches)
            return (
                set().union(*branches)
                if all_exact
                else _any_of(map(_as_query, branches))
            )
        case (
            node_kinds.MAX_REPEAT | node_kinds.MIN_REPEAT | node_kinds.POSSESSIVE_REPEAT
        ):
            return _analyze_repeat(*argument)
    return ANY_TEXT


def _analyze_repeat(
    min_count: int, max_count: int, subpattern: Iterable[tuple]
) -> set[bytes] | Query:
    if (min_count, max_count) == (0, 1) and isinstance(
        exact_set := _analyze_sequence(subpattern), set
    ):
        return exact_set | {b""}
    required = _analyze_sequence([*subpattern] * min(min_count, 3))
    return required if min_count == max_count <= 3 else _as_query(required)


def _analyze_character_class(members: list[tuple]) -> set[bytes] | Query:
    exact_set = set()
    for kind, argument in members:
        if kind is node_kinds.LITERAL:
            exact_set.add(_to_lowercase_bytes(argument))
        elif kind is node_kinds.RANGE and argument[1] - argument[0] < MAX_CLASS_MEMBERS:
            exact_set.update(
                map(_to_lowercase_bytes, range(argument[0], argument[1] + 1))
            )
        else:
            return ANY_TEXT
    return exact_set if len(exact_set) <= MAX_CLASS_MEMBERS else ANY_TEXT


def _to_lowercase_bytes(code_point: int) -> bytes:
    return chr(code_point).encode("utf-8", "surrogatepass").lower()
