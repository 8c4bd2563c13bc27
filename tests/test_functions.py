"""Column functions and the matching dialect, on small rows built here (odd ones included)."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodlens.functions import text as tx
from moodlens.functions.match import matches
from moodlens.operators import matching
from moodlens.operators.matching import Entry, hits_of, load_dictionary, match_keywords
from moodlens.functions.regex import analyze, to_java


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("x")).collect()[0].x


@pytest.mark.parametrize(
    "pattern,text,expected",
    [
        (r"\bçay\b", "bir çay lütfen", False),
        (r"\bçay\b", "xçay", True),
        (r"\bkzx\b", "kzx30", False),
        (r"\bkzx\b", "(kzx)", True),
        (r"\bkzx.?30\b", "kzx-30 endeksi", True),
        (r"\bkzx.?30\b", "kzx\n30", False),
        (r"kurul\b.*bildirim", "kurul yeni bildirim", True),
        (r"\bhisse\b", "hisseler", False),
        (r"\bpay piyasas", "pay piyasası", True),
        ("beta enerji|beta-enerji", "beta-enerji a.ş.", True),
        (r"\byaayşan\b", "yaayşan inşaat", True),
        (r"\byaayşan\b", "yaayşanlar", False),
        (r"\byaayşan\b", "yaayşan.", True),
    ],
)
def test_ascii_word_boundaries(spark, pattern, text, expected):
    assert _one(spark, text, lambda c: c.rlike(to_java(pattern))) is expected
    assert _one(spark, text, lambda c: matches(c, pattern)) is expected


def test_unicode_boundary_option(spark):
    assert _one(spark, "bir çay lütfen", lambda c: c.rlike(to_java(r"\bçay\b", "unicode"))) is True


def test_literal_analysis():
    alts = analyze(r"yaayşan inşaat|\byaayşan\b|kzx.?30|ab?c")
    assert [(a.literal, a.pure) for a in alts] == [("yaayşan inşaat", True), ("yaayşan", False), ("kzx", False), ("a", False)]
    assert analyze(r"(a|b)c") is None
    assert analyze(r"\d+") is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abkzx 30-çı\nİ_", max_size=12), min_size=1, max_size=8))
def test_guarded_match_equals_plain_regex(spark, texts):
    patterns = [r"\bkzx\b", r"kzx.?30", r"ab|\bçı", r"a\b", r"x-3|\bİ"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    entries = [Entry(str(i), p) for i, p in enumerate(patterns)]
    cols = []
    for i, p in enumerate(patterns):
        cols += [matches(F.col("s"), p).alias(f"g{i}"), F.array_contains(hits_of("s", entries)["label"], str(i)).alias(f"f{i}"),
                 F.col("s").rlike(to_java(p)).alias(f"r{i}")]
    for row in df.select(*cols).collect():
        for i in range(len(patterns)):
            assert row[f"g{i}"] == row[f"r{i}"] == row[f"f{i}"]


def test_search_text_keeps_separators_and_folds_dotted_i(spark):
    df = spark.createDataFrame(
        [("ECON", None, "İstanbul Borsa", None, None, "HTTPS://X.COM")],
        "themes string, persons string, organizations string, names string, extras string, url string",
    )
    assert df.select(tx.search_text().alias("t")).collect()[0].t == "econ  istanbul borsa   https://x.com"


@pytest.mark.parametrize(
    "raw,expected",
    [("2.5,1,2", 2.5), ("-15", -15.0), ("", None), (None, None), ("n/a", None), ("NaN,1", None),
     ("abc", None), ("1d", None), (" 2", None), ("1e400", None), ("1e2,3", 100.0), (".5", 0.5)],
)
def test_tone_parsing(spark, raw, expected):
    assert _one(spark, raw, tx.tone) == expected


def test_record_time_and_window(spark):
    from moodlens.operators.prepare import window_condition

    df = spark.createDataFrame(
        [("20240301070000-1",), ("20240302070000-2",), ("20240301065959-3",), ("20240302070001-4",), ("2024130107000x-5",)],
        "record_id string",
    )
    out = df.select("record_id", window_condition("2024-03-02 07:00:00").alias("w"), tx.record_time().alias("t")).collect()
    assert [r.w for r in out] == [True, True, False, False, False]
    assert out[-1].t is None and str(out[0].t) == "2024-03-01 07:00:00"


def test_scope_is_case_sensitive(spark):
    df = spark.createDataFrame([("x.com.tr",), ("X.COM.TR",), (None,), ("y.com",)], "source string")
    assert [r.s for r in df.select(tx.scope().alias("s")).collect()] == ["TR", "G20", None, "G20"]


def test_host_extraction(spark):
    urls = ["https://M.A.B.com.tr:8080/x?y", "www.x.co.uk/path", "x.com?q=http://y.com", None, "ftp://a.b.tr#f"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.h for r in df.select(tx.host().alias("h")).collect()] == [
        "m.a.b.com.tr", "www.x.co.uk", "x.com", None, "a.b.tr"
    ]


def test_random_patterns_validity_is_checked(spark):
    from moodlens.operators.matching import invalid_patterns

    rnd = random.Random(7)
    good = [f"abc{rnd.randint(0, 99)}" for _ in range(5)]
    assert invalid_patterns(spark, good + ["bad(", "[x"]) == {"bad(", "[x"}


def test_a_large_dictionary_is_matched_like_a_small_one(spark):
    # Made-up texts and entries for the test.
    texts = [("1", "kzx30 endeksi yükseldi"), ("2", "merkez bankası faiz kararı"), ("3", None), ("4", "bir çay"),
             ("5", "kzx-30 ve hisse"), ("6", "firma04711 ve firma00001")]
    entries = [Entry("k", r"\bkzx.?30\b"), Entry("m", "merkez bankası|merkez bankasi"), Entry("c", r"\bçay\b"),
               Entry("h", r"\bhisse\b")] + [Entry(f"f{i}", rf"\bfirma{i:05d}\b|firma-{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(texts, "id string, text string")
    found = {(r.id, r.label) for r in match_keywords(df, entries, keep=["id"]).collect()}
    assert found == {("1", "k"), ("2", "m"), ("5", "k"), ("5", "h"), ("6", "f4711"), ("6", "f1")}


def test_an_invalid_dictionary_is_rejected_by_entry(spark):
    rows = [("Alfa", "ALFA", "alfa", False), ("Beta", "BETA", "beta(", False), ("Gama", "G(", "gama", True)]
    table = spark.createDataFrame(rows, "label string, ticker string, pattern string, needs_context boolean")
    with pytest.raises(ValueError, match="Beta, Gama$"):
        load_dictionary(spark, table, "borsa")
    assert [r.valid for r in load_dictionary(spark, table.where("label = 'Alfa'"), "borsa").collect()] == [True]


@pytest.mark.parametrize("few", [0, 40])
def test_entries_are_found_wherever_their_words_begin_and_end(spark, monkeypatch, few):
    monkeypatch.setattr(matching, "FEW", few)
    patterns = ["dost inş", r"\bdost\b", "dost-ev", r"\bçdost", r"dost\b", "dost", "a dost", r"\bev\b|ş dostu", r"dost\b.?ev", "ışığ", r"dosta?\b", "ev"]
    rng = random.Random(5)
    pieces = ["dost", "ev", "inş", "ab", "a", "ş", "ç", "u", "ışığ", " ", "-", "_", "\n", ""]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 6))) for _ in range(1500)]
    entries = [Entry(str(i), p) for i, p in enumerate(patterns)]
    found = spark.createDataFrame([(t,) for t in texts], "s string").select("s", hits_of("s", entries)["label"].alias("hits")).collect()
    for r in found:
        assert sorted(r.hits, key=int) == [str(i) for i, p in enumerate(patterns) if re.search(p, r.s, re.ASCII)], r.s


def test_a_text_is_put_only_to_the_tests_whose_words_it_has(spark):
    entries = [Entry("b", r"merkez bankası|\bkzx\b|borsa-kuzey"), Entry("h", r"halka arz|\bipo\b")]
    texts = ["dün kzx yükseldi", "dün kzxa yükseldi", "merkez bankası"]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(matching.near_tests(F.col("s"), entries).alias("t")).collect()
    # A whole word that is found needs no further test.
    assert [[(t.entry, t.literal, t.regex) for t in r.t] for r in rows] == [[(0, None, None)], [], [(0, "merkez bankası", None)]]
