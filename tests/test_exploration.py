"""Exploration jobs over a few made-up articles, with results worked out by hand."""

import datetime as dt

import pytest
from article_tables import article, write_tables

from moodlens.plans import jobs

AS_OF = "2024-03-02 07:00:00"

ARTICLES = [
    article("20240301080000-1", "a.com.tr", "ECON_X", ";Alfabank,12;Other,40", None, "2"),
    article("20240301080000-2", "a.com.tr", "ECON_X", "Alfabank,12", None, "-1.25"),
    article("20240301080000-2", "a.com.tr", "ECON_X", "Alfabank,12", None, "-1.25"),  # delivered twice
    article("20240301080000-3", "b.com.tr", "ECON_STOCKMARKET", "alfabank,12", None, None),
    article("20240302080000-4", "b.com.tr", "ECON_X", "ab;Alfabank,12", None, "3"),  # the first name is too short
    article("20240302080000-5", "b.com.tr", "ECON_X", None, "Alfabank opens", "4"),
    article("20240302080000-6", "a.com.tr", "SPORTS", "Alfabank,12", None, "5"),
    article("20240302080000-7", "c.com", "ECON_X", "Alfabank,12", None, "6"),
    article("20240302080000-8", "a.com.tr", "ECON_X", ";;", None, "7"),
    article("20240228080000-9", "a.com.tr", "ECON_X", "Alfabank,12", None, "8"),  # before the days read
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("exploration")), {
        "articles": ARTICLES,
        "companies": [("Alfa", "ALFA", r"\balfabank\b", False)],
        "keywords": [("Alfa", r"\balfabank\b")],
        "gauge_tickers": [],
        "outlets": [("a.com.tr", "TU", 5)],
        "suffixes": [("com",), ("tr",), ("com.tr",)],
        "match_rules": [("topic", "econ_|stock"), ("context", r"\bborsa\b")],
        "timetable": [("g", 7, "gauge", None, None)],
    })


def test_top_organizations(spark, base):
    """First names only, verbatim, from on-topic articles of home outlets; repeats count."""
    assert [tuple(r) for r in jobs.top_organizations(spark, base, AS_OF).collect()] == [("Alfabank,12", 3), ("alfabank,12", 1)]
    assert [r.org for r in jobs.top_organizations(spark, base, AS_OF, n=1).collect()] == ["Alfabank,12"]


def test_sample_topical(spark, base):
    rows = [(r.record_id[-1], r.tone_head) for r in jobs.sample_topical(spark, base, AS_OF).collect()]
    assert sorted(rows, key=str) == [
        ("1", "2,0,0"), ("2", "-1.25,0,0"), ("2", "-1.25,0,0"), ("3", None), ("4", "3,0,0"), ("5", "4,0,0"), ("8", "7,0,0")]
    assert jobs.sample_topical(spark, base, AS_OF, n=3).count() == 3


def test_explore_run(spark, base):
    """One table holds each section's own result."""
    sections = {}
    for r in jobs.explore_run(spark, base, AS_OF, terms=["alfabank", "nobody"]).collect():
        sections.setdefault(r.section, []).append(r)
    assert set(sections) == {"top_organizations", "sample_mentions alfabank", "sample_topical", "field_provenance alfabank"}
    assert [(r.key, r.cnt) for r in sections["top_organizations"]] == [("Alfabank,12", 3), ("alfabank,12", 1)]
    assert len(sections["sample_mentions alfabank"]) == 5 and len(sections["sample_topical"]) == 7
    assert sum(r.cnt for r in sections["field_provenance alfabank"]) == 7
    chosen = {r.section for r in jobs.explore_run(spark, base, AS_OF).collect()}
    assert {"top_organizations", "sample_topical"} < chosen and len(chosen) == 4


def test_distinct_sources(spark, base):
    rows = {r.day: (r.n_rows, r.n_sources_est) for r in jobs.approx_distinct_sources(spark, base).collect()}
    assert rows == {dt.date(2024, 2, 28): (1, 1), dt.date(2024, 3, 1): (4, 2), dt.date(2024, 3, 2): (5, 3)}


def test_most_mentioned_organizations(spark, base):
    exact = {r.name: r.n_mentions for r in jobs.organization_mentions(spark, base).collect()}
    top = jobs.approx_top_organizations(spark, base, n=1).collect()
    assert [(r.name, r.est_mentions) for r in top] == [max(exact.items(), key=lambda x: x[1])]
    assert top[0].name.lower() == "alfabank"
