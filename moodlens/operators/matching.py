"""Dictionaries and matching: which articles mention which entries.

A dictionary is configuration. It is read once and becomes one constant of the plan: an array of entries, each with
its tests. Every article is matched against that array by the same few expressions, with no join and no shuffle,
whatever the number of entries.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import text as tx
from moodlens.functions.match import TESTS, as_test, passes, passes_one, tests_of, word
from moodlens.functions.regex import Alternative, analyze, to_java


@dataclass(frozen=True)
class Entry:
    label: str
    pattern: str
    ticker: str | None = None
    needs_context: bool = False
    origin: str | None = None


# --- dictionaries -------------------------------------------------------------


def gauge_dictionary(keywords: DataFrame, companies: DataFrame, gauge_tickers: DataFrame) -> DataFrame:
    """All market terms plus the companies whose ticker is chosen for the gauge.

    A chosen ticker that matches no company adds nothing; one shared by several
    companies adds each. Gauge entries never need context.
    """
    terms = keywords.select("label", "pattern", F.lit("keyword").alias("origin"))
    chosen = companies.join(gauge_tickers.select("ticker").distinct(), "ticker", "left_semi").select(
        "label", "pattern", F.lit("company").alias("origin")
    )
    return terms.unionByName(chosen)


def with_context_pattern(companies: DataFrame, context_pattern: str) -> DataFrame:
    """Add each ambiguous company's context: the shared context or its ticker as a word."""
    return companies.withColumn(
        "context_pattern",
        F.when(
            F.col("needs_context"),
            F.concat(F.lit(context_pattern + r"|\b"), F.lower("ticker"), F.lit(r"\b")),
        ),
    )


def collect_entries(dictionary: DataFrame) -> list[Entry]:
    """The entries of a dictionary; columns it lacks count as NULL."""
    own = set(dictionary.columns)
    names = ("label", "pattern", "ticker", "needs_context", "origin")
    rows = dictionary.select(*[F.col(n) if n in own else F.lit(None).alias(n) for n in names]).collect()
    return [Entry(r.label, r.pattern, r.ticker, bool(r.needs_context), r.origin) for r in rows]


_CHECKED: set[str] = set()


def _compiles(spark: SparkSession, patterns: list[str]) -> bool:
    listed = F.from_json(F.lit(json.dumps([to_java(p) for p in patterns])), "array<string>")
    try:
        spark.range(1).select(F.exists(listed, lambda p: F.rlike(F.lit(""), p))).collect()
        return True
    except Exception:
        return False


def invalid_patterns(spark: SparkSession, patterns) -> set[str]:
    """Patterns that the matching dialect rejects, found by bisection with tiny Spark jobs."""
    todo = [p for p in dict.fromkeys(patterns) if p is not None and p not in _CHECKED]
    bad: set[str] = set()
    stack = [todo] if todo else []
    while stack:
        group = stack.pop()
        if _compiles(spark, group):
            _CHECKED.update(group)
        elif len(group) == 1:
            bad.add(group[0])
        else:
            mid = len(group) // 2
            stack += [group[:mid], group[mid:]]
    return bad


def check_entries(spark: SparkSession, entries: list[Entry], context_pattern: str | None = None) -> None:
    """Reject a dictionary with any invalid pattern, naming the entries, before any scan."""
    own = {e: word(e.ticker.lower()) for e in entries if e.needs_context and e.ticker}
    bad = invalid_patterns(spark, [e.pattern for e in entries] + list(own.values()) + [context_pattern])
    if bad:
        names = sorted({str(e.label) for e in entries if e.pattern in bad or own.get(e) in bad})
        raise ValueError(f"invalid patterns in dictionary: {', '.join(names + ['<context>'] * (context_pattern in bad))}")


def load_dictionary(spark: SparkSession, companies: DataFrame, context_pattern: str) -> DataFrame:
    """Company entries with their context pattern. A dictionary with an invalid pattern is rejected, naming its entries."""
    check_entries(spark, collect_entries(companies), context_pattern)
    return with_context_pattern(companies, context_pattern).withColumn("valid", F.lit(True))


# --- matching -----------------------------------------------------------------


#: Characters at the start or end of a word by which texts are searched for literals.
HEAD = 4
#: Marks a whole word among the starts and ends of words.
WHOLE = "="
#: Tests without such a word that every text is put to; more are searched for at every place of a text.
FEW = 40
#: SQL type of tests with the place of their entry.
NEAR_TESTS = "array<struct<entry int, literal string, regex string>>"


def dictionary_array(entries: list[Entry], context_pattern: str | None = None, boundary: str = "ascii") -> Column:
    """The entries as one constant: label, ticker, origin, tests, and for ambiguous ones the tests of their context."""

    def context(e: Entry) -> list[dict] | None:
        if context_pattern is None or not e.needs_context:
            return None
        own = tests_of(word(e.ticker.lower()), boundary) if e.ticker else []
        return tests_of(context_pattern, boundary) + own

    rows = [
        {"label": e.label, "ticker": e.ticker, "origin": e.origin, "tests": tests_of(e.pattern, boundary), "context": context(e)}
        for e in entries if e.pattern is not None
    ]
    kind = f"array<struct<label string, ticker string, origin string, tests {TESTS}, context {TESTS}>>"
    return F.from_json(F.lit(json.dumps(rows)), kind)


def hits_of(text: str, entries: list[Entry], context_pattern: str | None = None, boundary: str = "ascii") -> Column:
    """The entries found in a text column, as an array; an ambiguous company also needs its context in the same text.

    Context is the shared context pattern or the company's own ticker, lower case, as a whole word. Without
    context_pattern no entry needs any. The text must be a column of its own: it is read once per test.
    """
    text = F.col(text)
    passed = F.filter(near_tests(text, entries, boundary), lambda t: passes_one(text, t))
    found = _entries_of(passed, dictionary_array(entries, context_pattern, boundary))
    return F.filter(found, lambda e: e["context"].isNull() | passes(text, e["context"]))


def near(text: Column, entries: list[Entry], boundary: str = "ascii") -> Column:
    """The entries that a text may hold, as it has what one of their tests needs; no other can match."""
    return _entries_of(near_tests(text, entries, boundary), dictionary_array(entries, boundary=boundary))


def _entries_of(tests: Column, dictionary: Column) -> Column:
    return F.transform(F.array_distinct(F.transform(tests, lambda t: t["entry"])), lambda i: F.get(dictionary, i))


def near_tests(text: Column, entries: list[Entry], boundary: str = "ascii") -> Column:
    """The tests, each with the place of its entry, that a text may pass, as it has a word, or the start or end of one, that they need.

    An alternative that is one whole word is found by that word alone; its test has nothing left to ask.
    """
    patterns = [e.pattern for e in entries if e.pattern is not None]
    alts = [(i, alt) for i, p in enumerate(patterns) for alt in analyze(p) or [Alternative(p, None, False)]]
    whole = [boundary == "ascii" and is_word(alt) for _, alt in alts]
    tests = [{"entry": i} | (as_test(alt, boundary) if not w else {}) for (i, alt), w in zip(alts, whole)]
    tests = F.from_json(F.lit(json.dumps(tests)), NEAR_TESTS)
    by_word, rest = tests_by_word([alt for _, alt in alts], whole)
    by_head, always = tests_by_head([alt for _, alt in alts], rest) if len(rest) > FEW else ({}, rest)
    found = F.when(text.isNotNull(), F.lit(always).cast("array<int>"))
    if by_word:
        keys, places = sorted({key.removeprefix(WHOLE)[:HEAD] for key in by_word}), _places(by_word)
        ends = [lambda w: F.substring(w, 1, HEAD), lambda w: F.substring(w, -HEAD, HEAD)]
        known = F.filter(F.split(text, r"\W+"), lambda w: ends[0](w).isin(keys) | ends[1](w).isin(keys))
        parts = F.flatten(F.transform(F.array_distinct(known), lambda w: F.array(*[end(w) for end in ends], F.concat(F.lit(WHOLE), w))))
        found = F.array_union(F.flatten(F.filter(F.transform(parts, places), lambda at: at.isNotNull())), found)
    if by_head:
        heads = F.regexp_extract_all(text, F.lit(f"(?s)(?=({'.' * HEAD}))"), F.lit(1))
        known = F.array_intersect(heads, F.lit(list(by_head)).cast("array<string>"))
        found = F.array_union(F.flatten(F.transform(known, _places(by_head))), found)
    return F.transform(found, lambda i: F.get(tests, i))


def _places(at: dict[str, list[int]]) -> Callable[[Column], Column]:
    """Finds the places of a word. A map is searched key by key, so there are many small ones, picked by the word's checksum."""
    maps: list[dict] = [{} for _ in at]
    for key, places in at.items():
        maps[zlib.crc32(key.encode()) % len(maps)][key] = places
    listed = F.from_json(F.lit(json.dumps(maps)), "array<map<string, array<int>>>")
    return lambda w: F.get(listed, (F.crc32(w.cast("binary")) % len(maps)).cast("int"))[w]


def is_word(alt: Alternative) -> bool:
    """Whether an alternative asks for one word of ASCII word characters and nothing else."""
    return bool(alt.literal) and alt.pattern == word(alt.literal) and re.fullmatch(r"\w+", alt.literal, re.ASCII) is not None


def word_keys(alt: Alternative) -> set[str]:
    """First or last characters of words that any text matching the alternative has.

    Words are runs of ASCII word characters. One inside the literal is a word of the text as it stands; one at the
    literal's end may go on in the text, unless the pattern demands a boundary there.
    """
    keys = set()
    for m in re.finditer(r"\w+", alt.literal or "", re.ASCII):
        word_starts, word_ends = m.start() > 0 or alt.starts, m.end() < len(alt.literal) or alt.ends
        long = len(m[0]) >= HEAD
        if word_starts and (long or word_ends):
            keys.add(m[0][:HEAD])
        if word_ends and (long or word_starts):
            keys.add(m[0][-HEAD:])
    return keys


def tests_by_word(alts: list[Alternative], whole: list[bool]) -> tuple[dict[str, list[int]], list[int]]:
    """Places of the alternatives by the word that each needs, marked for whole ones, and of those that need none.

    Of several words, the one that fewest alternatives share finds the fewest in vain.
    """
    needs = [{WHOLE + alt.literal} if w else word_keys(alt) for alt, w in zip(alts, whole)]
    shared = Counter(key for keys in needs for key in keys)
    at: dict[str, list[int]] = {}
    for i, keys in enumerate(needs):
        if keys:
            at.setdefault(min(keys, key=lambda k: (shared[k], k)), []).append(i)
    return at, [i for i, keys in enumerate(needs) if not keys]


def tests_by_head(alts: list[Alternative], places: list[int]) -> tuple[dict[str, list[int]], list[int]]:
    """Of the alternatives at these places, those by the first characters of their literals, and those with none or a shorter one.

    One pass over a text finds the heads in it, and only their alternatives are then tested, however large the dictionary.
    """
    at: dict[str, list[int]] = {}
    always = []
    for i in places:
        head = (alts[i].literal or "")[:HEAD]
        if len(head) < HEAD:
            always.append(i)
        else:
            at.setdefault(head, []).append(i)
    return at, always


def match_keywords(
    df: DataFrame,
    entries: list[Entry],
    text: str = "text",
    keep: list[str] | None = None,
    boundary: str = "ascii",
    context_pattern: str | None = None,
) -> DataFrame:
    """One row per (row, entry) whose pattern matches the text, however often it occurs."""
    keep = [c for c in (keep or df.columns) if c != text]
    hits = df.select(*keep, F.explode(hits_of(text, entries, context_pattern, boundary)).alias("_hit"))
    return hits.select(*keep, "_hit.label", "_hit.ticker", "_hit.origin")


def match_entities(
    df: DataFrame,
    entries: list[Entry],
    context_pattern: str,
    text: str = "text",
    keep: list[str] | None = None,
    boundary: str = "ascii",
) -> DataFrame:
    """Company hits: the pattern matches, and an ambiguous company also has context."""
    return match_keywords(df, entries, text, keep, boundary, context_pattern)


def match_plain_and_context(
    df: DataFrame,
    entries: list[Entry],
    context_pattern: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Pattern hits of ambiguous companies, each flagged with whether the context holds."""
    keep = [c for c in (keep or df.columns) if c != text]
    ambiguous = dictionary_array([e for e in entries if e.needs_context], context_pattern)
    hits = df.select(*keep, text, F.explode(F.filter(ambiguous, lambda e: passes(F.col(text), e["tests"]))).alias("_hit"))
    return hits.select(*keep, "_hit.label", passes(F.col(text), F.col("_hit.context")).alias("with_context"))


def field_flags(df: DataFrame, entries: list[Entry], keep: list[str], boundary: str = "ascii") -> DataFrame:
    """One row per (row, entry) matching within at least one single field, with a flag per field.

    Each field is lower-cased on its own; a flag is NULL when its field is NULL. What matches a field leaves its first
    characters in the joined text, too: one search there finds the few entries to test field by field.
    """
    lowered = df.select(*keep, tx.search_text().alias("_text"), *[tx.lower_text(f).alias(f"_f_{f}") for f, _, _ in tx.FIELD_FLAGS])
    lowered = lowered.withColumn("_near", near(F.col("_text"), entries, boundary=boundary))

    def flagged(e: Column) -> Column:
        flags = [passes(F.col(f"_f_{f}"), e["tests"]).alias(name) for f, name, _ in tx.FIELD_FLAGS]
        return F.struct(e["label"].alias("label"), e["origin"].alias("origin"), *flags)

    names = [name for _, name, _ in tx.FIELD_FLAGS]
    found = F.filter(F.transform("_near", flagged), lambda m: F.greatest(*[m[n] for n in names]))
    return lowered.select(*keep, F.explode(found).alias("_m")).select(*keep, "_m.label", "_m.origin", *[f"_m.{n}" for n in names])


def match_any_field(articles: DataFrame, entries: list[Entry]) -> DataFrame:
    return field_flags(articles, entries, ["record_id"]).drop("origin")


# --- dictionary audit ---------------------------------------------------------


def audit_dictionary(
    companies: DataFrame,
    keywords: DataFrame,
    gauge_tickers: DataFrame,
    expected_companies: int = 100,
    expected_gauge: int = 28,
) -> DataFrame:
    """One data-quality row: entry counts, duplicate tickers, plain and ambiguous counts."""
    spark = companies.sparkSession
    dups = (
        companies.groupBy("ticker").count().where(F.col("count") > 1)
        .agg(F.sort_array(F.collect_list("ticker")))
    )
    unknown = gauge_tickers.join(companies.select("ticker"), "ticker", "left_anti").agg(
        F.sort_array(F.collect_list("ticker"))
    )
    out = spark.range(1).select(
        companies.select(F.count(F.lit(1))).scalar().alias("n_companies"),
        companies.select(F.count_if(~F.col("needs_context"))).scalar().alias("n_plain"),
        companies.select(F.count_if(F.col("needs_context"))).scalar().alias("n_ambiguous"),
        dups.scalar().alias("duplicate_tickers"),
        gauge_dictionary(keywords, companies, gauge_tickers).select(F.count(F.lit(1))).scalar().alias("n_gauge"),
        unknown.scalar().alias("unknown_gauge_tickers"),
    )
    return out.withColumn(
        "ok",
        (F.col("n_companies") == expected_companies)
        & (F.col("n_gauge") == expected_gauge)
        & (F.size("duplicate_tickers") == 0),
    )
