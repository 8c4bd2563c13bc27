"""A hand-checked example: five entries, fifteen articles, one report time.

Each article probes one rule: window ends, tone limit, topic filter, scope,
context for ambiguous names, support and sign gates. The expected numbers are
worked out by hand from the rules.
"""

import math

import pytest
from article_tables import article, write_tables

from moodlens.plans import jobs

AS_OF = "2024-03-02 07:00:00"

ENTRIES = [
    ("Alfa", "ALFA", r"\balfabank\b", False),
    ("Beta", "BETA", "beta enerji|beta-enerji", False),
    ("Gama", "GAMA", r"\bgamatel\b", False),
    ("Delta", "DLTA", r"delta hava|\bdlta\b", True),
    ("Zeta", "ZETA", r"\bzetagida\b", False),
]

ARTICLES = [
    article("20240301070000-1", "a.com.tr", "ECON_X", "Alfabank", None, "2"),
    article("20240302070000-2", "b.com.tr", "ECON_X", "Alfabank;Beta Enerji", None, "4"),
    article("20240301120000-3", "a.com.tr", "ECON_X", "Alfabank", None, "15"),
    article("20240301120000-4", "a.com.tr", "ECON_X", "Alfabank", None, "15.25"),
    article("20240301065959-5", "a.com.tr", "ECON_X", "Alfabank", None, "9"),
    article("20240301120000-6", "a.com.tr", "SPORTS", "Alfabank", None, "9"),
    article("20240301120000-7", None, "ECON_X", "Alfabank", None, "9", url="https://www.x.com.tr/7"),
    article("20240301120000-8", "b.com.tr", "ECON_X", "Beta Enerji", None, "-4"),
    article("20240301120000-9", "a.com.tr", "ECON_X", "Delta Hava", None, "-9"),
    article("20240301120000-10", "a.com.tr", "ECON_X", "Delta Hava", "hisse", "1"),
    article("20240301120000-11", "b.com.tr", "ECON_X", "DLTA", None, "2"),
    article("20240301120000-12", "a.com.tr", "ECON_X", "Gamatel", None, "-3"),
    article("20240301120000-13", "c.com", "ECON_X", "Alfabank", None, "-2"),
    article("20240301120000-14", "a.com.tr", "ECON_X", "Zetagida", None, None),
    article("20240301120000-15", "a.com.tr", None, "Zetagida", None, "1"),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    return write_tables(spark, folder, {
        "articles": ARTICLES,
        "companies": ENTRIES,
        "keywords": [(lbl, pat) for lbl, _, pat, _ in ENTRIES],
        "gauge_tickers": [],
        "outlets": [("a.com.tr", "TU", 5)],
        "suffixes": [("com",), ("tr",), ("com.tr",)],
        "match_rules": [("topic", "econ_|stock"), ("context", r"\bborsa\b|\bhisse\b")],
        "timetable": [("g", 7, "gauge", None, None), ("r", 10, "ranking", "TR", "positive")],
    })


def test_keyword_stats(spark, base):
    rows = {(r.scope, r.label): (r.tone_avg, r.n_articles) for r in jobs.keyword_stats(spark, base, AS_OF).collect()}
    assert rows == {
        ("TR", "Alfa"): (7.0, 3), ("TR", "Beta"): (0.0, 2), ("TR", "Delta"): (-2.0, 3),
        ("TR", "Gama"): (-3.0, 1), ("G20", "Alfa"): (-2.0, 1),
    }


def test_gauge(spark, base):
    rows = {r.scope: r for r in jobs.gauge_run(spark, base, AS_OF, publish=False).collect()}
    tr, g20 = rows["TR"], rows["G20"]
    assert (tr.current, tr.n_articles, tr.n_keywords, tr.n_keywords_total) == (2.5, 9, 2, 4)
    assert (tr.band, tr.dial) == (4, 2.5)
    assert g20.current is None and (g20.n_articles, g20.n_keywords, g20.n_keywords_total) == (1, 0, 1)
    assert (g20.band, g20.dial) == (None, 0.0)


def test_ranking(spark, base):
    rows = jobs.ranking_run(spark, base, AS_OF, publish=False).collect()
    pos = sorted((r for r in rows if r.scope == "TR" and r.direction == "positive"), key=lambda r: r.rank)
    assert [(r.rank, r.label, r.avg_tone, r.n_articles, r.n_domains, r.top_domain, r.single_source) for r in pos] == [
        (1, "Alfa", 7.0, 3, 2, "b.com.tr", False),
        (2, "Delta", 1.5, 2, 2, "b.com.tr", False),
        (3, "Beta", 0.0, 2, 1, "b.com.tr", True),
    ]
    assert all(r.status == "published" and r["count"] == 3 for r in pos)
    skips = {(r.scope, r.direction): (r.status, r.reason, r["count"], r.rank) for r in rows if r.status == "skipped"}
    assert skips == {
        ("TR", "negative"): ("skipped", "sign", 0, None),
        ("G20", "positive"): ("skipped", "support", 0, None),
        ("G20", "negative"): ("skipped", "support", 0, None),
    }


def test_ranking_summary(spark, base):
    rows = {(r.scope, r.direction): r for r in jobs.ranking_summary(spark, base, AS_OF).collect()}
    tr = rows[("TR", "positive")]
    assert (tr.total_articles, tr.total_companies_qualified, tr.leader) == (8, 3, "Alfa")
    assert rows[("TR", "negative")].leader is None


def test_coverage(spark, base):
    rows = {r.label: (r.no_filter, r.with_filter) for r in jobs.coverage_funnel(spark, base, AS_OF).collect()}
    assert rows == {"Alfa": (6, 5), "Beta": (2, 2), "Gama": (1, 1), "Delta": (3, 3), "Zeta": (2, 1)}
    total = jobs.topical_volume(spark, base, AS_OF).collect()[0].n
    assert total == 11


def test_coverage_run_sections(spark, base):
    rows = jobs.coverage_run(spark, base, AS_OF).collect()
    home = {r.label: r for r in rows if r.section == "home"}
    assert math.isclose(home["Alfa"].pct, 500 / 6) and home["Alfa"].all_lost is False
    assert [r.with_filter for r in rows if r.section == "total"] == [11]


def test_ambiguous_context(spark, base):
    rows = {(r.scope, r.label): r for r in jobs.ambiguous_context_effect(spark, base, AS_OF).collect()}
    d = rows[("TR", "Delta")]
    assert (d.n_pattern, d.n_with_context, d.n_removed) == (3, 2, 1)


def test_entity_hits_subset_of_plain_hits(spark, base):
    plain = {(r.record_id, r.label) for r in jobs.match_keywords(spark, base).collect()}
    ent = {(r.record_id, r.label) for r in jobs.match_entities(spark, base).collect()}
    assert ent <= plain and ("20240301120000-9", "Delta") in plain - ent


def test_rolling_equals_single_runs(spark, base):
    rows = jobs.rolling_reports(spark, base, "2024-03-01", "2024-03-02").collect()
    at = [r for r in rows if r.slot == "g" and str(r.as_of) == "2024-03-02 07:00:00"]
    assert {(r.scope, r.current, r.n_articles) for r in at} == {("TR", 2.5, 9), ("G20", None, 1)}
    ranked = [r for r in rows if r.slot == "r" and str(r.as_of) == "2024-03-01 10:00:00"]
    assert [(r.status, r.reason) for r in ranked] == [("skipped", "support")]


def test_capped_gauge_and_floor(spark, base):
    capped = {r.scope: r for r in jobs.gauge_capped_tone(spark, base, AS_OF).collect()}
    tr = capped["TR"]
    assert (tr.current, tr.n_articles, tr.n_keywords, tr.n_keywords_total) == (3.5, 10, 2, 4)
    floor = {r.scope: r for r in jobs.gauge_article_floor(spark, base, AS_OF).collect()}
    assert (floor["TR"].current, floor["TR"].shown, floor["TR"].current_shown) == (2.5, False, None)
    assert floor["G20"].shown is False


def test_top_entities_have_no_quorum(spark, base):
    rows = jobs.top_entities(spark, base, AS_OF).collect()
    assert sorted((r.scope, r.direction, r.rank, r.label) for r in rows) == [
        ("TR", "positive", 1, "Alfa"), ("TR", "positive", 2, "Delta"), ("TR", "positive", 3, "Beta")
    ]


def test_country_scope_ranking_uses_the_lookup_only(spark, base):
    rows = jobs.country_scope_ranking(spark, base, AS_OF).collect()
    got = {(r.scope, r.direction): (r.status, r.reason, r["count"]) for r in rows}
    assert got == {
        ("TR", "positive"): ("skipped", "support", 1),
        ("TR", "negative"): ("skipped", "support", 1),
        ("G20", "positive"): ("skipped", "support", 0),
        ("G20", "negative"): ("skipped", "support", 0),
    }


def test_source_share_flags(spark, base):
    rows = {r.label: r for r in jobs.source_share_flags(spark, base, AS_OF).collect() if r.scope == "TR"}
    assert set(rows) == {"Alfa", "Beta", "Delta"}
    assert (rows["Alfa"].main_domain, rows["Alfa"].main_hits, rows["Alfa"].flagged) == ("a.com.tr", 2, True)
    assert (rows["Delta"].main_domain, rows["Delta"].top_share, rows["Delta"].flagged) == ("a.com.tr", 0.5, False)
    assert (rows["Beta"].main_domain, rows["Beta"].top_share, rows["Beta"].flagged) == ("b.com.tr", 1.0, True)


def test_ranking_digest_text(spark, base):
    rows = jobs.ranking_digest(spark, base, AS_OF, header="Top {direction} ({scope})\n", footer="end", unit="hits").collect()
    assert [(r.scope, r.direction, r.n_lines) for r in rows] == [("TR", "positive", 3)]
    assert rows[0].text == (
        "Top positive (TR)\n1. Alfa: +7.00 (3 hits)\n2. Delta: +1.50 (2 hits)\n3. Beta: +0.00 (2 hits)\n\nend"
    )


def test_gauge_run_publishes_record_and_text(spark, base, tmp_path):
    from moodlens.sources import sinks

    out = str(tmp_path / "reports")
    jobs.gauge_run(spark, base, AS_OF, out_dir=out)
    back = sinks.read_reports(spark, out).collect()
    gauges = {r.scope: r.current for r in back if r.kind == "gauge"}
    texts = [r.text for r in back if r.kind == "digest"]
    assert gauges == {"TR": 2.5, "G20": None}
    assert len(texts) == 1 and "02.03.2024 07:00 UTC" in texts[0] and "+2.50" in texts[0] and "N/A" in texts[0]
    assert {r.tag for r in back} == {"20240302_0700"}


def test_range_windows_equal_single_runs_for_odd_times_and_long_windows(spark, base, tmp_path):
    import datetime as dt

    from moodlens.plans import reports as rp
    from moodlens.plans.setup import load_setup

    # Made-up records: a minute that doesn't exist, full hours at both window ends, and a late delivery.
    rows = [article(f"{t}-{i}", "a.com.tr", "ECON_X", "Alfabank", None, str(i)) for i, t in enumerate([
        "20240301076100", "20240301070000", "20240302070000", "20240302070001", "20240229080000", "20240229065959"])]
    rows.append(article("20240301090000-9", "a.com.tr", "ECON_X", "Alfabank", None, "9", partition_date=dt.date(2024, 3, 4)))
    s = load_setup(spark, base)
    s.articles = spark.createDataFrame(rows, s.articles.schema)
    for hours in (24, 48):
        ranged = rp.window_stats(s, "2024-03-01", "2024-03-04", hours=hours).where("kind = 'gauge'")
        got = {(r.as_of.day, r.scope, r.label): (r.n_articles, round(r.avg_tone, 9)) for r in ranged.collect()}
        want = {
            (day, r.scope, r.label): (r.n_articles, round(r.tone_avg, 9))
            for day in (1, 2, 3, 4) for r in rp.keyword_stats_at(s, f"2024-03-0{day} 07:00:00", hours).collect()
        }
        assert got == want
    assert want[2, "TR", "Alfa"][0] == 4
