"""Declared schemas of every input and of the report records."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

ARTICLE_TEXT_FIELDS = ("url", "source", "themes", "persons", "organizations", "names", "extras", "tone_raw")

ARTICLES = T.StructType(
    [T.StructField("record_id", S), T.StructField("partition_date", T.DateType())]
    + [T.StructField(c, S) for c in ARTICLE_TEXT_FIELDS]
)
ARTICLE_COLUMNS = tuple(ARTICLES.fieldNames())

COMPANIES = T.StructType(
    [
        T.StructField("label", S),
        T.StructField("ticker", S),
        T.StructField("pattern", S),
        T.StructField("needs_context", T.BooleanType()),
    ]
)
KEYWORDS = T.StructType([T.StructField("label", S), T.StructField("pattern", S)])
GAUGE_TICKERS = T.StructType([T.StructField("ticker", S)])
OUTLETS = T.StructType(
    [T.StructField("domain", S), T.StructField("countrycode", S), T.StructField("cnt", T.LongType())]
)
SUFFIXES = T.StructType([T.StructField("suffix", S)])
MATCH_RULES = T.StructType([T.StructField("rule", S), T.StructField("pattern", S)])
TIMETABLE = T.StructType(
    [
        T.StructField("slot", S),
        T.StructField("hour", T.IntegerType()),
        T.StructField("kind", S),
        T.StructField("scope", S),
        T.StructField("direction", S),
    ]
)

TABLES = {
    "articles": ARTICLES,
    "companies": COMPANIES,
    "keywords": KEYWORDS,
    "gauge_tickers": GAUGE_TICKERS,
    "outlets": OUTLETS,
    "suffixes": SUFFIXES,
    "match_rules": MATCH_RULES,
    "timetable": TIMETABLE,
}

# One report record: a gauge row, a ranking row or a ranking skip row.
REPORT_FIELDS = (
    ("slot", S),
    ("kind", S),
    ("as_of", T.TimestampType()),
    ("scope", S),
    ("direction", S),
    ("status", S),
    ("reason", S),
    ("count", T.LongType()),
    ("rank", T.IntegerType()),
    ("label", S),
    ("avg_tone", T.DoubleType()),
    ("n_articles", T.LongType()),
    ("n_domains", T.LongType()),
    ("top_domain", S),
    ("single_source", T.BooleanType()),
    ("current", T.DoubleType()),
    ("n_keywords", T.LongType()),
    ("n_keywords_total", T.LongType()),
    ("band", T.IntegerType()),
    ("dial", T.DoubleType()),
)
REPORTS = T.StructType([T.StructField(n, t) for n, t in REPORT_FIELDS])
REPORT_COLUMNS = tuple(n for n, _ in REPORT_FIELDS)

# The full document behind one report: what it was computed with, its totals and outcome, and the statistics of every
# keyword or company. A gauge document covers both scopes, so its own scope is null.
DOCUMENTS = """
    kind string, as_of timestamp, scope string, direction string,
    parameters struct<hours int, tone_limit double, min_articles int, quorum int, length int>,
    totals struct<n_articles bigint, n_labels bigint>,
    gauges array<struct<scope string, current double, n_articles bigint, n_keywords bigint, n_keywords_total bigint, band int, dial double>>,
    status string, reason string, count bigint,
    entries array<struct<scope string, label string, n_articles bigint, avg_tone double, n_domains bigint, top_domain string, rank int>>
"""
