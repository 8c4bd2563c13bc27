"""Operators on small rows built here, checked against brute-force Python versions."""

import itertools

from pyspark.sql import functions as F

from moodlens import schemas
from moodlens.operators import digest as dg
from moodlens.operators import graph as gr
from moodlens.operators import history as hs
from moodlens.operators import quality as ql
from moodlens.operators.diagnostics import first_organization
from moodlens.operators.domains import with_registered_domain
from moodlens.operators.gauge import band, dial, gauge_value
from moodlens.operators.outlets import primary_country
from moodlens.operators.util import scopes_frame


def test_registered_domain(spark):
    sfx = spark.createDataFrame([("com",), ("tr",), ("com.tr",), ("co.uk",)], "suffix string")
    urls = ["https://m.a.b.com.tr/x", "http://com.tr/", "b.com.tr", "https://x.co.uk", "https://x.uk", None,
            "https://WWW.Example.COM:443/a", "https://localhost/x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.domain for r in with_registered_domain(df, sfx).collect()]
    assert got == ["b.com.tr", None, "b.com.tr", "x.co.uk", None, None, "example.com", None]


def test_primary_country(spark):
    rows = [("a.com", None, 9), ("a.com", "X", 2), ("b.com", "US", 5), ("b.com", "FR", 5), ("b.com", "DE", 3),
            ("B.COM", "UK", 1), (None, "TU", 100), ("c.com", None, 4), ("b.com", "US", 5)]
    df = spark.createDataFrame(rows, schemas.OUTLETS)
    got = {r.domain: (r.countrycode, r.cnt) for r in primary_country(df).collect()}
    assert got == {"a.com": ("X", 9), "b.com": ("FR", 5), "B.COM": ("UK", 1), "c.com": (None, 4)}


def test_first_organization(spark):
    rows = [(";Acme,12;Other,40",), ("ab;Acme",), (";;",), (None,)]
    df = spark.createDataFrame(rows, "organizations string").select(first_organization().alias("o"))
    assert [r.o for r in df.collect()] == ["Acme,12", "ab", None, None]


def test_organization_items(spark):
    df = spark.createDataFrame([("acme,12;acme,40;x,y;;b,",)], "organizations string")
    got = sorted((r.name, r.first) for r in hs.organization_items(df).collect())
    assert got == [("acme", False), ("acme", True), ("b,", True), ("x,y", True)]


def test_gauge_value_is_unweighted_and_fills_scopes(spark):
    stats = spark.createDataFrame(
        [("TR", "A", 6.0, 3), ("TR", "B", 0.0, 9), ("TR", "C", 100.0, 2)], "scope string, label string, tone_avg double, n_articles long"
    )
    got = {r.scope: r for r in gauge_value(stats, scopes_frame(spark)).collect()}
    assert (got["TR"].current, got["TR"].n_articles, got["TR"].n_keywords, got["TR"].n_keywords_total) == (3.0, 14, 2, 3)
    assert (got["G20"].current, got["G20"].n_articles, got["G20"].n_keywords) == (None, 0, 0)


def test_bands_and_dial(spark):
    vals = [-3.0, -1.0, 1.0, 3.0, 3.01, None, 12.5, -11.0]
    df = spark.createDataFrame([(v,) for v in vals], "c double")
    out = df.select(band("c").alias("b"), dial("c").alias("d")).collect()
    assert [r.b for r in out] == [1, 2, 3, 4, 5, None, 5, 1]
    assert [r.d for r in out] == [-3.0, -1.0, 1.0, 3.0, 3.01, 0.0, 10.0, -10.0]


def test_ranking_digest_budget(spark):
    rows = [("TR", "positive", "published", 1, "A" * 60, 1.5, 3), ("TR", "positive", "published", 2, "B" * 150, 1.0, 2),
            ("TR", "positive", "published", 3, "C", 0.0, 2), ("TR", "negative", "skipped", None, None, None, None)]
    df = spark.createDataFrame(rows, "scope string, direction string, status string, rank int, label string, avg_tone double, n_articles long")
    out = dg.ranking_digest(df, header="H\n", footer="F", unit="u").collect()
    assert len(out) == 1
    assert out[0].text == "H\n1. " + "A" * 60 + ": +1.50 (3 u)\n\nF" and out[0].n_lines == 1


def test_signed_format_rounds_from_binary(spark):
    vals = [0.125, 2.675, -0.25, 0.0, 1.005, -0.001]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.s for r in df.select(dg.signed2(F.col("v")).alias("s")).collect()]
    assert got == [format(v, "+.2f") for v in vals]


def test_gauge_digest_text(spark):
    import datetime as dt

    t = dt.datetime(2024, 3, 2, 7, 0)
    rows = [("g", t, "TR", 0.4, 1234, 3), ("g", t, "G20", None, 0, None)]
    df = spark.createDataFrame(rows, "slot string, as_of timestamp, scope string, current double, n_articles long, band int")
    text = dg.gauge_digest(df, header="H", footer="F", unit="u", home_name="Home", foreign_name="Abroad",
                           band_names=("b1", "b2", "b3", "b4", "b5", "none")).collect()[0].text
    assert text == "H\n02.03.2024 07:00 UTC\n\nHome: +0.40 (b3)\n  1,234 u\n\nAbroad: N/A (none)\n  0 u\n\nF"


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f2"), ("c", "a"), ("x", "e")]
    got = {r.label: (r.component, r.size) for r in gr.connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in {x for e in edges for x in e}:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def test_label_pairs_match_brute_force(spark):
    rows = [("TR", 1.0, ["b", None, "a", "c"]), ("TR", 3.0, ["a", "b"]), ("G20", 2.0, ["a"]), ("TR", 5.0, ["a", "b"])]
    df = spark.createDataFrame(rows, "scope string, tone double, labels array<string>")
    got = {(r.scope, r.label_a, r.label_b): (r.n_rows, r.avg_tone) for r in gr.pair_stats(df).collect()}
    want = {}
    for scope, tone, labels in rows:
        for a, b in itertools.combinations(sorted(x for x in labels if x), 2):
            n, s = want.get((scope, a, b), (0, 0.0))
            want[(scope, a, b)] = (n + 1, s + tone)
    assert got == {k: (n, s / n) for k, (n, s) in want.items()}


def test_quality_reports_count_repeats(spark):
    import datetime as dt

    d = dt.date(2025, 9, 2)
    row = ("20250901101500-1", d, "u", "s.com.tr", "ECON", None, None, None, None, "1,2")
    rows = [row, row, ("20250902101500-2", d, None, None, "", None, None, None, None, "n/a"),
            ("20250903101500-3", d, "u", "s.com.tr", "ECON", None, None, None, None, "20"),
            ("20250901101500-1", d, "u2", "s.com.tr", "ECON", None, None, None, None, "1,2")]
    df = spark.createDataFrame(rows, schemas.ARTICLES)
    v = ql.validate_articles(df).collect()[0]
    assert (v.n_rows, v.n_repeats, v.n_bad_tone, v.n_no_tone, v.n_out_of_range, v.n_no_source, v.n_no_themes) == (5, 1, 1, 0, 1, 1, 1)
    dup = ql.duplicate_records(df).collect()
    assert [(r.record_id, r.n_copies, r.n_versions) for r in dup] == [("20250901101500-1", 3, 2)]
    late = ql.late_deliveries(df).collect()[0]
    assert (late.n_rows, late.n_late, late.n_early, late.max_lag_days) == (5, 3, 1, 1)
    urls = {r.url: (r.n_records, r.n_rows) for r in ql.repeated_urls(df).collect()}
    assert urls == {"u": (2, 3)}


def test_field_provenance_keeps_null_and_false_apart(spark):
    import datetime as dt

    from moodlens.operators.diagnostics import field_provenance, sample_mentions

    d = dt.date(2025, 9, 2)

    def row(i, source, themes, orgs, url):
        return (f"2025090210000{i}-{i}", d, url, source, themes, None, orgs, None, None, "1,0")

    rows = [
        row(1, "a.com.tr", "ECON_ACME", "acme", "https://a.com.tr/1"),
        row(2, "a.com.tr", None, "acme;x", "https://a.com.tr/2"),
        row(3, "a.com.tr", "ECON", "acme", "https://a.com.tr/3"),
        row(4, "b.com", "ACME", "acme", "https://b.com/4"),
        row(5, "a.com.tr", "ECON", "other", "https://a.com.tr/acme"),
    ]
    df = spark.createDataFrame(rows, schemas.ARTICLES)
    got = {(r.in_themes, r.in_orgs, r.in_url): (r.cnt, r.fields) for r in field_provenance(df, "acme").collect()}
    assert got == {
        (True, True, False): (1, "themes, orgs"),
        (None, True, False): (1, "orgs"),
        (False, True, False): (1, "orgs"),
        (False, False, True): (1, "url"),
    }
    sample = sample_mentions(df, "acme", n=3).collect()
    assert len(sample) == 3 and len({r.record_id for r in sample}) == 3
    assert len(sample_mentions(df, "acme", n=10).collect()) == 4
