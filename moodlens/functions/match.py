"""Boolean match expressions for one dictionary pattern, in the matching dialect."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens.functions.regex import Alternative, analyze, to_java

#: SQL type of the tests of a pattern.
TESTS = "array<struct<literal string, regex string>>"


def tests_of(pattern: str, boundary: str = "ascii") -> list[dict]:
    """The top-level alternatives of a pattern, each with a literal it cannot do without and its Java regex.

    An unanchored match of ``A|B`` is a match of ``A`` or of ``B``. The regex is None for an alternative that is nothing
    but its literal; the literal is None where none is certain, and the pattern is then tested as a whole.
    """
    alts = analyze(pattern)
    if alts is None:
        return [{"literal": None, "regex": to_java(pattern, boundary)}]
    return [as_test(a, boundary) for a in sorted(alts, key=lambda a: not a.pure)]


def as_test(alt: Alternative, boundary: str = "ascii") -> dict:
    return {"literal": alt.literal, "regex": None if alt.pure else to_java(alt.pattern, boundary)}


def passes(text: Column, tests: Column) -> Column:
    """True when the text passes one of the tests; NULL for NULL text."""
    return F.exists(tests, lambda t: passes_one(text, t))


def passes_one(text: Column, test: Column) -> Column:
    """A regex runs only where its literal occurs."""
    return (test["literal"].isNull() | text.contains(test["literal"])) & (test["regex"].isNull() | F.rlike(text, test["regex"]))


def matches(text: Column, pattern: str, boundary: str = "ascii") -> Column:
    """True when ``pattern`` matches somewhere in ``text``; NULL for NULL text."""
    found = []
    for test in tests_of(pattern, boundary):
        parts = [text.contains(test["literal"])] * (test["literal"] is not None)
        parts += [text.rlike(test["regex"])] * (test["regex"] is not None)
        found.append(reduce(lambda a, b: a & b, parts))
    return reduce(or_, found)


def word(token: str) -> str:
    """Pattern for ``token`` as a whole word."""
    return r"\b" + token + r"\b"
