"""The report archive and the report folder, on articles whose reports can be worked out by hand."""

import datetime as dt
import glob
import json

import pytest
from article_tables import article, write_tables
from pyspark.sql import functions as F

from moodlens import schemas
from moodlens.plans import jobs
from moodlens.sources import sinks

NAMES = ("alfa", "beta", "gama", "delta")


def news(hour, name, tone, source="a.com.tr"):
    news.n += 1
    return article(f"20240302{hour:02d}0000-{news.n}", source, "ECON_X", name, None, str(tone))


news.n = 0


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Three companies with two positive articles each before 10:00 and one company with a single negative one."""
    rows = [news(8, name, tone) for name in NAMES[:3] for tone in (1, 2)] + [news(9, "delta", -5), news(9, "alfa", 3, "b.com.tr")]
    return write_tables(spark, str(tmp_path_factory.mktemp("archive")), {
        "articles": rows,
        "companies": [(n.title(), n.upper(), n, False) for n in NAMES],
        "keywords": [("A", "alfa"), ("D", "delta")],
        "gauge_tickers": [],
        "outlets": [("a.com.tr", "TU", 5)],
        "suffixes": [("com",), ("tr",), ("com.tr",)],
        "match_rules": [("topic", "econ_"), ("context", "borsa")],
        "timetable": [("early", 7, "gauge", None, None), ("noon", 12, "gauge", None, None), ("again", 12, "gauge", None, None),
                      ("up", 10, "ranking", "TR", "positive"), ("down", 10, "ranking", "TR", "negative")],
    })


def test_archive_of_one_day(spark, base, scratch):
    got = jobs.archive_reports(spark, base, "2024-03-02", "2024-03-02", out_dir=scratch)
    assert got.schema.simpleString() == (
        "struct<kind:string,as_of:timestamp,scope:string,direction:string,status:string,label:string,n_articles:bigint,"
        "avg_tone:double,n_domains:bigint,top_domain:string,rank:int>")
    at = lambda hour: dt.datetime(2024, 3, 2, hour)
    up = [("Alfa", 3, 2.0, 2, "b.com.tr", 1), ("Beta", 2, 1.5, 1, "a.com.tr", 2), ("Gama", 2, 1.5, 1, "a.com.tr", 3),
          ("Delta", 1, -5.0, 1, "a.com.tr", None)]
    want = [("gauge", at(7), None, None, None, None, None, None, None, None, None),
            ("gauge", at(12), "TR", None, None, "A", 3, 2.0, None, None, None),
            ("gauge", at(12), "TR", None, None, "D", 1, -5.0, None, None, None),
            ("ranking", at(10), "TR", "negative", "skipped", None, None, None, None, None, None)]
    want += [("ranking", at(10), "TR", "positive", "published", *row) for row in up]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_documents_are_kept_apart(spark, base, scratch):
    first = jobs.archive_reports(spark, base, "2024-03-02", "2024-03-02", out_dir=scratch).collect()
    both = jobs.archive_reports(spark, base, "2024-03-03", "2024-03-03", out_dir=scratch).collect()
    again = jobs.archive_reports(spark, base, "2024-03-03", "2024-03-03", out_dir=scratch).collect()
    assert sorted(both, key=str) == sorted(again, key=str)
    assert sorted((r for r in again if r.as_of.day == 2), key=str) == sorted(first, key=str)
    files = glob.glob(f"{scratch}/document=*/minute=*/*.json")
    assert len(files) == 8  # two days with two gauges and two rankings
    with open(next(f for f in files if "ranking_TR_negative/minute=20240302_1000" in f), encoding="utf-8") as file:
        document = json.loads(file.read())
    assert document["reason"] == "sign" and document["count"] == 0 and document["entries"] is None
    assert document["totals"] == {"n_articles": 8, "n_labels": 4} and document["parameters"]["quorum"] == 3
    gauge = sinks.read_archive(spark, scratch).where("kind = 'gauge' and hour(as_of) = 12 and day(as_of) = 2").first()
    assert [(g.scope, g.current, g.n_articles) for g in gauge.gauges] == [("TR", 2.0, 4), ("G20", None, 0)]


def records(spark, *rows):
    """Report records from (kind, scope, direction, status, label, text)."""
    table = spark.createDataFrame(rows, "kind string, scope string, direction string, status string, label string, text string")
    return table.withColumn("as_of", F.to_timestamp(F.lit("2024-03-02 10:00:00")))


def stored(spark, path):
    return sorted((r.kind, r.scope, r.direction, r.label or r.text) for r in sinks.read_reports(spark, path).collect())


def test_a_batch_replaces_its_partitions_only(spark, scratch):
    sinks.write_reports(records(spark, ("ranking", "TR", "positive", "published", "Alfa", None), ("digest", "TR", "positive", None, None, "post")), scratch)
    sinks.write_reports(records(spark, ("ranking", "TR", "negative", "published", "Beta", None)), scratch)
    assert stored(spark, scratch) == [("digest", "TR", "positive", "post"), ("ranking", "TR", "negative", "Beta")]


def test_a_skipped_rerun_withdraws_its_text(spark, scratch):
    up, down = ("TR", "positive"), ("TR", "negative")
    sinks.merge_reports(records(spark, ("ranking", *up, "published", "Alfa", None), ("digest", *up, None, None, "post")), scratch)
    sinks.merge_reports(records(spark, ("ranking", *down, "published", "Beta", None), ("digest", *down, None, None, "other")), scratch)
    assert stored(spark, scratch) == [("digest", *down, "other"), ("digest", *up, "post"), ("ranking", *down, "Beta"), ("ranking", *up, "Alfa")]
    for _ in range(2):
        sinks.merge_reports(records(spark, ("ranking", *up, "skipped", None, None)), scratch)
        assert stored(spark, scratch) == [("digest", *down, "other"), ("ranking", *down, "Beta"), ("ranking", *up, None)]
    sinks.merge_reports(records(spark, ("ranking", *down, "skipped", None, None)), scratch)
    assert stored(spark, scratch) == [("ranking", *down, None), ("ranking", *up, None)]


def test_fields_against_a_large_dictionary(spark):
    """Five thousand entries; each field on its own, never across two."""
    from moodlens.operators.matching import Entry, match_any_field

    entries = [Entry(f"L{i}", rf"\bname{i}\b|firm {i} inc") for i in range(5000)]
    fields = dict.fromkeys(schemas.ARTICLE_COLUMNS)
    rows = [fields | {"record_id": "1", "persons": "name7", "url": "https://x/name7/name42", "names": "NAME70"},
            fields | {"record_id": "2", "persons": "firm 9", "organizations": "inc; Firm 4999 İnc"}, fields | {"record_id": "3"}]
    got = match_any_field(spark.createDataFrame([tuple(r.values()) for r in rows], schemas.ARTICLES), entries).collect()
    found = {(r.record_id, r.label): [n[3:] for n, v in r.asDict().items() if v is True] for r in got}
    assert found == {("1", "L7"): ["persons", "url"], ("1", "L42"): ["url"], ("1", "L70"): ["names"], ("2", "L4999"): ["orgs"]}
    assert next(r for r in got if r.label == "L42").in_themes is None
