"""The matching dialect, and literal guards that make matching cheap.

Dictionary patterns are unanchored, case-sensitive regular expressions in which
``.`` matches anything but a line feed and ``\\b`` is an ASCII word boundary:
only ``[0-9A-Za-z_]`` are word characters, so letters such as ``ç`` or ``ı``
count as non-word. Java's ``\\b`` is Unicode-aware, so :func:`to_java` rewrites
each boundary outside a character class into ASCII look-arounds and adds the
``d`` (Unix lines) flag.

Matching is the one hot spot: every article against every pattern. Most
alternatives of a pattern contain a literal run that any match must contain, so
a ``contains`` test, which is a plain byte search, can rule an alternative out
before the regex engine runs, and a purely literal alternative needs no regex
at all. :func:`analyze` finds those literals.
"""

from __future__ import annotations

from dataclasses import dataclass

ASCII_WORD = "[0-9A-Za-z_]"
ASCII_BOUNDARY = f"(?:(?<={ASCII_WORD})(?!{ASCII_WORD})|(?<!{ASCII_WORD})(?={ASCII_WORD}))"
ASCII_NON_BOUNDARY = f"(?:(?<={ASCII_WORD})(?={ASCII_WORD})|(?<!{ASCII_WORD})(?!{ASCII_WORD}))"

# Characters that stand for themselves when escaped with a backslash.
_ESCAPED_LITERALS = set(".-/\\|()[]{}*+?^$ #&~,:;'\"!%=<>@`")


def to_java(pattern: str, boundary: str = "ascii") -> str:
    """Rewrite a dictionary pattern into the equivalent Java pattern.

    ``boundary="unicode"`` keeps Java's own Unicode-aware ``\\b`` instead.
    """
    if boundary == "unicode":
        return "(?dU)" + pattern
    if boundary != "ascii":
        raise ValueError(f"boundary must be 'ascii' or 'unicode', not {boundary!r}")
    out = []
    in_class = False
    prev_literal: str | None = None
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if not in_class and nxt == "b":
                out.append(_boundary(prev_literal, _next_literal(pattern, i + 2)))
                prev_literal = None
            elif not in_class and nxt == "B":
                out.append(ASCII_NON_BOUNDARY)
            else:
                out.append(c + nxt)
                prev_literal = nxt if nxt in _ESCAPED_LITERALS and not in_class and not _quantified(pattern, i + 2) else None
            i += 2
            continue
        if c == "[" and not in_class:
            in_class = True
        elif c == "]" and in_class:
            in_class = False
        out.append(c)
        plain = not in_class and c not in _SPECIAL and c != "]"
        prev_literal = c if plain and not _quantified(pattern, i + 1) else None
        i += 1
    return "(?d)" + "".join(out)


_SPECIAL = set("\\.[](){}|?*+^$")
_WORD = set("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_")


def _quantified(pattern: str, j: int) -> bool:
    """Whether the token ending just before position j is made optional or repeated."""
    return j < len(pattern) and pattern[j] in "?*+{"


def _next_literal(pattern: str, j: int) -> str | None:
    """The literal character at position j if it is certainly matched there, else None."""
    if j >= len(pattern):
        return None
    c = pattern[j]
    if c == "\\":
        if j + 1 < len(pattern) and pattern[j + 1] in _ESCAPED_LITERALS and not _quantified(pattern, j + 2):
            return pattern[j + 1]
        return None
    if c in _SPECIAL or _quantified(pattern, j + 1):
        return None
    return c


def _boundary(before: str | None, after: str | None) -> str:
    """An ASCII word boundary, reduced to one look-around when a neighbour is a known character."""
    if after is not None:
        return f"(?<!{ASCII_WORD})" if after in _WORD else f"(?<={ASCII_WORD})"
    if before is not None:
        return f"(?!{ASCII_WORD})" if before in _WORD else f"(?={ASCII_WORD})"
    return ASCII_BOUNDARY


def split_alternatives(pattern: str) -> list[str] | None:
    """Split a pattern at its top-level ``|``; None if it cannot be parsed."""
    parts, start, depth, in_class, i = [], 0, 0, False, 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            i += 2
            continue
        if in_class:
            if c == "]":
                in_class = False
        elif c == "[":
            in_class = True
        elif c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
            if depth < 0:
                return None
        elif c == "|" and depth == 0:
            parts.append(pattern[start:i])
            start = i + 1
        i += 1
    if depth != 0 or in_class:
        return None
    parts.append(pattern[start:])
    return parts


@dataclass(frozen=True)
class Alternative:
    """One top-level alternative of a pattern.

    ``literal`` must occur in any text the alternative matches (None when no
    such literal could be proven); ``pure`` means the alternative is exactly
    that literal, so a substring test decides it. ``starts`` and ``ends`` tell
    that the pattern demands a word boundary before and after the literal.
    """

    pattern: str
    literal: str | None
    pure: bool
    starts: bool = False
    ends: bool = False


def _analyze_alternative(alt: str) -> Alternative:
    runs: list[tuple[str, bool, bool]] = []
    run: list[str] = []
    edges: set[int] = set()  # places in the run where a word boundary is certain
    pure = True
    prev_literal = False

    def close() -> None:
        runs.append(("".join(run), 0 in edges, len(run) in edges))
        run.clear()
        edges.clear()

    i = 0
    while i < len(alt):
        c = alt[i]
        if c == "\\":
            if i + 1 >= len(alt):
                return Alternative(alt, None, False)
            nxt = alt[i + 1]
            i += 2
            if nxt in "bB":
                # Zero-width: the characters on both sides stay adjacent.
                pure = False
                prev_literal = False
                if nxt == "b" and not _quantified(alt, i):
                    edges.add(len(run))
                continue
            if nxt in _ESCAPED_LITERALS:
                run.append(nxt)
                prev_literal = True
                continue
            return Alternative(alt, None, False)
        if c in "()[]{}^$|":
            return Alternative(alt, None, False)
        if c in "?*+.":
            pure = False
            if c in "?*" and prev_literal and run:
                run.pop()
            close()
            prev_literal = False
            i += 1
            continue
        run.append(c)
        prev_literal = True
        i += 1
    close()
    best, starts, ends = max(runs, key=lambda r: len(r[0]))
    if not best:
        return Alternative(alt, None, False)
    return Alternative(alt, best, pure and best == "".join(r[0] for r in runs), starts, ends)


def analyze(pattern: str) -> list[Alternative] | None:
    """Alternatives of a pattern with their literal guards.

    None when some alternative has no provable literal; such a pattern is then
    matched as a whole without a guard.
    """
    parts = split_alternatives(pattern)
    if parts is None:
        return None
    alts = [_analyze_alternative(p) for p in parts]
    if any(a.literal is None for a in alts):
        return None
    return alts
