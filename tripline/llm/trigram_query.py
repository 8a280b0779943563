"""Extract the trigrams that a text must contain to match a regular expression.

Applies Cox, "Regular Expression Matching with a Trigram Index" (2012), to the syntax tree from
Python's regex parser. Trigrams are lowercase ASCII. Unsupported constructs add no constraints, so a
query may produce false positives but never false negatives.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import TypeVar

T = TypeVar("T")

# Subpatterns with more alternatives than this are not expanded into exact strings.
_MAX_EXACT_STRINGS = 12
# Java and Python parse these differently: nested and intersected classes, \v, and comments mode.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-zA-Z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. A query with no terms matches every text."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate(self, contains: Callable[[str], T]) -> T:
        """Evaluate the query, with ``contains`` mapping each trigram to a Boolean, column or document set."""
        results = (
            contains(term) if isinstance(term, str) else term.evaluate(contains)
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, results)


MATCH_ALL = TrigramQuery(True, ())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(query for query in queries if query.terms)
    return terms[0] if len(terms) == 1 else TrigramQuery(True, terms)


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in terms
        else terms[0] if len(terms) == 1 else TrigramQuery(False, terms)
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )


def _merge_alternatives(
    options: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(option, set) for option in options)
        and len(set().union(*options)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*options)
    return _any_of(map(_as_query, options))


def _analyse_node(opcode: object, argument: object) -> set[str] | TrigramQuery:
    """Return the node's exact match set if it is small, otherwise a query that every match satisfies."""
    if opcode is syntax.LITERAL and argument < 128:
        return {chr(argument).lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.IN:
        return _merge_alternatives([_analyse_node(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(argument[3])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _merge_alternatives([{""}, _analyse_sequence(body)])
        return _as_query(_analyse_sequence([*body] * min(min_repeats, 3)))
    return MATCH_ALL


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    conjuncts, exact_strings = [], {""}
    for node_info in (_analyse_node(*node) for node in nodes):
        if isinstance(node_info, TrigramQuery):
            conjuncts, exact_strings = [*conjuncts, exact_strings, node_info], {""}
        elif len(exact_strings) * len(node_info) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], node_info
        else:
            exact_strings = {
                left + right for left in exact_strings for right in node_info
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query for a Java regex, or ``MATCH_ALL`` if it requires no trigram or uses Java-only syntax."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL
