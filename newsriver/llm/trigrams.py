"""Which trigrams a text must hold before a regular expression can match it.

The answer for a pattern is a set of alternatives, each a set of trigrams in
lower case: a text that lacks a trigram of every alternative has no match (Cox,
"Regular Expression Matching with a Trigram Index", 2012).  ``ANY_TEXT``, one
alternative without trigrams, means that the pattern can't be narrowed down.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser

Alternatives = frozenset[frozenset[str]]

ANY_TEXT: Alternatives = frozenset([frozenset()])
#: Most strings or alternatives that are followed up; beyond that, a condition is given up, never a match.
MOST = 64


def needed_trigrams(pattern: str) -> Alternatives:
    return of_sequence(_parser.parse(pattern))[1]


def of_strings(strings: set[str]) -> Alternatives:
    return simplest({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def simplest(found: set[frozenset[str]]) -> Alternatives:
    """Without alternatives that ask for more than another does."""
    return frozenset(a for a in found if not any(b < a for b in found))


def both(a: Alternatives, b: Alternatives) -> Alternatives:
    joined = simplest({x | y for x in a for y in b})
    return joined if len(joined) <= MOST else min(a, b, key=lambda c: (c == ANY_TEXT, len(c)))


def of_sequence(parsed) -> tuple[set[str] | None, Alternatives]:
    """The strings that ``parsed`` matches, in lower case, if they are few, and its alternatives."""
    strings, every, found = {""}, True, ANY_TEXT
    for op, value in parsed:
        own, needed = of_part(op, value)
        if own is not None and len(own) * len(strings) <= MOST:
            strings = {a + b for a in strings for b in own}
            continue
        every, found = False, both(found, of_strings(strings))
        strings = own if own is not None else {""}
        found = both(found, needed)
    return (strings if every else None), both(found, of_strings(strings))


def of_part(op, value) -> tuple[set[str] | None, Alternatives]:
    if op is ops.LITERAL:
        return {chr(value).lower()}, ANY_TEXT
    if op is ops.IN:
        ranges = [(v, v) if kind is ops.LITERAL else v if kind is ops.RANGE else None for kind, v in value]
        if None not in ranges and sum(b - a + 1 for a, b in ranges) <= MOST // 4:
            return {chr(c).lower() for a, b in ranges for c in range(a, b + 1)}, ANY_TEXT
    elif op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return {""}, ANY_TEXT
    elif op is ops.SUBPATTERN:
        return of_sequence(value[-1])
    elif op is ops.ATOMIC_GROUP:
        return of_sequence(value)
    elif op is ops.BRANCH:
        ways = [of_sequence(way) for way in value[1]]
        every = None if any(own is None for own, _ in ways) else set().union(*[own for own, _ in ways])
        return every, simplest(set().union(*[needed for _, needed in ways]))
    elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        least, most, inner = value
        own, needed = of_sequence(inner)
        if own is not None and most == 1:
            return own | ({""} if least == 0 else set()), ANY_TEXT
        return None, needed if least else ANY_TEXT
    return None, ANY_TEXT
