"""Convert a regular expression to a Boolean query over the trigrams that a match must contain.

This follows R. Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce
false positives, but never false negatives. Trigrams are lowercase ASCII, so one index supports
expressions in either case.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_STRINGS = 32
MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """An AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: frozenset["Query | str"]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query and its subqueries."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams for part in self.parts
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, frozenset())


def all_of(parts: Iterable[Query | str]) -> Query:
    """Combine the parts with AND."""
    flattened = set()
    for part in parts:
        flattened |= (
            part.parts if isinstance(part, Query) and part.needs_all else {part}
        )
    return Query(True, frozenset(flattened))


def any_of(parts: Iterable[Query]) -> Query:
    """Combine the parts with OR."""
    branches = frozenset(parts)
    if MATCH_ALL in branches:
        return MATCH_ALL
    return next(iter(branches)) if len(branches) == 1 else Query(False, branches)


def regex_to_query(pattern: str) -> Query:
    """Build the trigram query for a pattern in the regex syntax common to Java and Python.

    Returns ``MATCH_ALL`` if no trigram is required, or if Python cannot parse the pattern, as with
    Java-only syntax.
    """
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


# Analysis result for a subpattern: the exact set of strings it can match, or else a query.
MatchInfo = set[str] | Query


def _to_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: syntax.SubPattern) -> MatchInfo:
    conjuncts, strings = [], {""}
    for info in (_analyze_node(opcode, value) for opcode, value in nodes):
        if isinstance(info, set) and len(strings) * len(info) <= MAX_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in info}
        elif isinstance(info, set):
            conjuncts.append(strings)
            strings = info
        else:
            conjuncts += [strings, info]
            strings = {""}
    return all_of(map(_to_query, [*conjuncts, strings])) if conjuncts else strings


def _analyze_node(opcode: int, value) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, subpattern = value
            info = _analyze_sequence(subpattern)
            if max_count == 1:
                return info if min_count else _analyze_alternation([info, {""}])
            return _to_query(info) if min_count else MATCH_ALL
    return MATCH_ALL


def _analyze_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return any_of(map(_to_query, branches))


def _analyze_char_class(members: list[tuple]) -> MatchInfo:
    code_points = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = value if opcode == syntax.RANGE else (value, value)
        code_points.update(range(first, last + 1))
    if len(code_points) > MAX_CLASS_SIZE or not all(
        0x20 <= code < 0x7F for code in code_points
    ):
        return MATCH_ALL
    return {chr(code).lower() for code in code_points}
