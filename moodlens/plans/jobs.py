"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds ``articles.parquet`` and the small lookup tables
(``companies``, ``keywords``, ``gauge_tickers``, ``outlets``, ``suffixes``,
``match_rules``, ``timetable``), each as ``<name>.parquet``. Report times are
arguments; ``DEFAULT_AS_OF`` is the example report time the jobs use when none
is given. Range jobs default to every partition date present in the table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens import config
from moodlens.functions import text as tx
from moodlens.operators import gauge as gg
from moodlens.operators import matching as mt
from moodlens.operators import prepare as pp
from moodlens.operators import ranking as rk
from moodlens.operators.domains import registered_domain as _registered_domain
from moodlens.operators import diagnostics as dg
from moodlens.operators import digest as dgt
from moodlens.operators import graph as gr
from moodlens.operators import history as hs
from moodlens.operators import outlets as ol
from moodlens.operators import quality as ql
from moodlens.operators.util import materialize, pairs_frame
from moodlens.plans import archive as ar
from moodlens.plans import extras as ex
from moodlens.plans import reports as rp
from moodlens.plans import totals as tt
from moodlens.plans.setup import load_setup
from moodlens.sources import sinks as sk
from moodlens.sources import snapshots
from moodlens.sources import tables as tb

DEFAULT_AS_OF = "2025-09-15 07:00:00"


def utc(spark: SparkSession) -> SparkSession:
    """All times are UTC; the session zone decides how timestamps are parsed and shown."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def data_days(articles: DataFrame):
    """First and last partition date of the article table (one small aggregate)."""
    row = articles.agg(F.min("partition_date"), F.max("partition_date")).first()
    return row[0], row[1]


def _range(s, first_day, last_day):
    if first_day is None or last_day is None:
        d0, d1 = data_days(s.articles)
        first_day = first_day or d0
        last_day = last_day or d1
    return first_day, last_day


# --- sources -----------------------------------------------------------------


def scan_news(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Article rows of the partition dates a window touches, unfiltered by record time."""
    utc(spark)
    return tb.scan_news(spark, tb.table_path(base_dir, "articles"), as_of, hours)


# --- per-record fields --------------------------------------------------------


def in_window(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Article rows whose record time lies in the closed window ending at as_of."""
    utc(spark)
    return pp.in_window(tb.Tables(spark, base_dir).articles, as_of, hours)


def search_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each article's lower-cased search text built from six fields."""
    return tb.Tables(spark, base_dir).articles.select("record_id", tx.search_text().alias("text"))


def parse_tone(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric tone of each article, NULL when unusable."""
    return tb.Tables(spark, base_dir).articles.select("record_id", "tone_raw", tx.tone().alias("tone"))


def registered_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered domain of each article's url from the suffix table."""
    t = tb.Tables(spark, base_dir)
    return _registered_domain(t.articles, t.suffixes)


def trim_tone(spark: SparkSession, base_dir: str, limit: float = config.TONE_LIMIT) -> DataFrame:
    """Article rows with a tone within the limit; nothing is capped."""
    t = tb.Tables(spark, base_dir)
    return pp.trim_tone(t.articles, limit).select("record_id", "source", "tone_raw", "tone")


def filter_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article rows whose themes carry a topic code."""
    t = tb.Tables(spark, base_dir)
    topic = pp.rule_pattern(t.match_rules, config.TOPIC_RULE)
    return pp.filter_topic(t.articles, topic).select("record_id", "themes")


def assign_scope(spark: SparkSession, base_dir: str, home_suffix: str = config.HOME_SUFFIX) -> DataFrame:
    """Home or foreign scope of each article with an outlet name."""
    return pp.with_scope(tb.Tables(spark, base_dir).articles, home_suffix).select("record_id", "source", "scope")


def prepare_articles(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Every derived per-record field of the window's partition dates."""
    utc(spark)
    t = tb.Tables(spark, base_dir)
    topic = pp.rule_pattern(t.match_rules, config.TOPIC_RULE)
    return pp.prepare_articles(t.articles, topic, as_of, hours)


# --- dictionaries and matching ---------------------------------------------------


def load_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company entries with their context pattern and pattern validity."""
    t = tb.Tables(spark, base_dir)
    context = pp.rule_pattern(t.match_rules, config.CONTEXT_RULE)
    return mt.load_dictionary(spark, t.companies, context)


def gauge_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market terms plus the chosen gauge companies."""
    t = tb.Tables(spark, base_dir)
    return mt.gauge_dictionary(t.keywords, t.companies, t.gauge_tickers)


def audit_dictionary(spark: SparkSession, base_dir: str, expected_companies: int = 100,
                     expected_gauge: int = 28) -> DataFrame:
    """One data-quality row about the dictionaries."""
    t = tb.Tables(spark, base_dir)
    return mt.audit_dictionary(t.companies, t.keywords, t.gauge_tickers, expected_companies, expected_gauge)


def match_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """All (article, gauge entry) pairs whose pattern matches the search text."""
    s = load_setup(spark, base_dir)
    rows = s.articles.select("record_id", tx.tone().alias("tone"), tx.search_text().alias("text"))
    return mt.match_keywords(rows, s.gauge_entries, keep=["record_id", "tone"]).select("record_id", "label", "tone")


def match_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company hits, with context required for ambiguous names."""
    s = load_setup(spark, base_dir)
    rows = s.articles.select("record_id", tx.tone().alias("tone"), tx.search_text().alias("text"))
    hits = mt.match_entities(rows, s.company_entries, s.context, keep=["record_id", "tone"])
    return hits.select("record_id", "label", "ticker", "tone")


def match_any_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-field match flags of each (article, gauge entry) pair matching some field."""
    s = load_setup(spark, base_dir)
    return mt.match_any_field(s.articles, s.gauge_entries)


# --- gauge ---------------------------------------------------------------------


def keyword_stats(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean tone and hits per scope and gauge entry in the window."""
    utc(spark)
    return rp.keyword_stats_at(load_setup(spark, base_dir), as_of).select("scope", "label", "tone_avg", "n_articles")


def gauge_value(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                min_articles: int = config.GAUGE_MIN_ARTICLES) -> DataFrame:
    """The unweighted gauge per scope, both scopes always present."""
    utc(spark)
    return rp.gauge_value_at(load_setup(spark, base_dir), as_of, min_articles)


def gauge_capped_tone(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, limit: float = config.TONE_LIMIT) -> DataFrame:
    """The gauge with tones beyond the limit capped instead of dropped."""
    utc(spark)
    return rp.gauge_value_at(load_setup(spark, base_dir), as_of, cap=True, limit=limit)


def gauge_article_floor(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        floor: int = config.GAUGE_FLOOR) -> DataFrame:
    """Whether each scope's gauge has enough hits to be shown."""
    utc(spark)
    return gg.gauge_floor(rp.gauge_value_at(load_setup(spark, base_dir), as_of), floor)


# --- ranking -------------------------------------------------------------------


def entity_stats(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hits, mean tone and domains per scope and company in the window."""
    utc(spark)
    return rp.entity_stats_at(load_setup(spark, base_dir), as_of)


def min_support(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = config.RANKING_MIN_SUPPORT) -> DataFrame:
    """Company statistics with at least n hits."""
    return rk.min_support(entity_stats(spark, base_dir, as_of), n)


def single_source_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Supported companies whose hits all come from one domain."""
    return rk.single_source(min_support(spark, base_dir, as_of)).select(
        "scope", "label", "n_articles", "n_domains", "top_domain", "flagged"
    )


def ranking_status(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   quorum: int = config.RANKING_QUORUM) -> DataFrame:
    """Whether each scope and direction can be published, or why not."""
    return rk.ranking_status(min_support(spark, base_dir, as_of), pairs_frame(spark), quorum=quorum)


def top_entities(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = config.RANKING_LENGTH) -> DataFrame:
    """The first n companies of each scope and direction."""
    return rk.top_entities(min_support(spark, base_dir, as_of), pairs_frame(spark), n=n).select(
        "scope", "direction", "rank", "label", "avg_tone", "n_articles", "n_domains", "top_domain"
    )


def ranking_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals shown with each ranking: hits, qualified companies, leader."""
    return rk.ranking_summary(materialize(entity_stats(spark, base_dir, as_of)), pairs_frame(spark))


def ranking_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, scope: str | None = None,
                direction: str | None = None, out_dir: str | None = None, publish: bool = True) -> DataFrame:
    """Rankings or skip records at as_of; with ``publish`` also refreshes the lookup and saves them.

    Records go to the report folder by kind and time tag; post texts only for
    published rankings.
    """
    utc(spark)
    s = load_setup(spark, base_dir)
    rows = rp.ranking_report(s, as_of, scope, direction)
    if not publish:
        return rows
    refresh_outlets(spark, base_dir)
    rows = materialize(rows)
    stamped = rows.withColumn("as_of", F.lit(tx.to_timestamp(as_of))).withColumn("kind", F.lit("ranking"))
    texts = dgt.ranking_digest(rows).withColumn("as_of", F.lit(tx.to_timestamp(as_of))).withColumn("kind", F.lit("digest"))
    sk.merge_reports(stamped.unionByName(texts, allowMissingColumns=True), out_dir or sk.default_store(spark, "moodlens/reports"))
    return rows


def gauge_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
              publish: bool = True) -> DataFrame:
    """Both scopes' gauge with band and dial; with ``publish`` also refreshes the lookup and saves it."""
    utc(spark)
    s = load_setup(spark, base_dir)
    rows = rp.gauge_report(s, as_of)
    if not publish:
        return rows
    refresh_outlets(spark, base_dir)
    rows = materialize(rows)
    stamped = rows.withColumn("as_of", F.lit(tx.to_timestamp(as_of))).withColumn("kind", F.lit("gauge"))
    texts = dgt.gauge_digest(stamped, by=["as_of"]).withColumn("kind", F.lit("digest"))
    sk.merge_reports(stamped.unionByName(texts, allowMissingColumns=True), out_dir or sk.default_store(spark, "moodlens/reports"))
    return rows


def source_share_flags(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       cap: float = config.SOURCE_SHARE_CAP) -> DataFrame:
    """Companies where one domain supplies more than the allowed share of hits."""
    utc(spark)
    return rk.source_share(rp.entity_hits(load_setup(spark, base_dir), as_of), cap=cap)


# --- ranges --------------------------------------------------------------------


def rolling_reports(spark: SparkSession, base_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Every scheduled gauge and ranking of a range of days, in one pass."""
    utc(spark)
    s = load_setup(spark, base_dir)
    first_day, last_day = _range(s, first_day, last_day)
    return rp.rolling_reports(s, first_day, last_day)


def hourly_gauge_history(spark: SparkSession, base_dir: str, first_day=None, last_day=None) -> DataFrame:
    """The trailing gauge at every whole hour of a range of days."""
    utc(spark)
    s = load_setup(spark, base_dir)
    first_day, last_day = _range(s, first_day, last_day)
    return rp.hourly_gauge(s, first_day, last_day)


def mood_band(spark: SparkSession, base_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Band and dial of every scheduled gauge of a range."""
    reports = rolling_reports(spark, base_dir, first_day, last_day).where(F.col("kind") == "gauge")
    return gg.with_band(reports.select("slot", "as_of", "scope", "current"))



# --- outlet lookup ----------------------------------------------------------------


def read_outlets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outlet country lookup as delivered, typed."""
    return tb.read_outlets(spark, tb.table_path(base_dir, "outlets"))


def primary_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per outlet domain from its highest-count rows."""
    return ol.primary_country(tb.Tables(spark, base_dir).outlets)


LOOKUP_TABLE = "moodlens.outlet_country"


def refresh_outlets(spark: SparkSession, base_dir: str, table: str = LOOKUP_TABLE, path: str | None = None) -> DataFrame:
    """Rebuild the outlet country table from the delivered lookup, replacing its contents."""
    reduced = ol.primary_country(tb.read_outlets(spark, tb.table_path(base_dir, "outlets")))
    return sk.write_lookup(reduced, table, path or sk.default_store(spark, table.replace(".", "/")))


def write_lookup(spark: SparkSession, base_dir: str, table: str = LOOKUP_TABLE, path: str | None = None) -> DataFrame:
    """Save the reduced outlet lookup as a table, replacing its contents."""
    return refresh_outlets(spark, base_dir, table, path)


# --- diagnostics -------------------------------------------------------------------


def _scanned(s, as_of):
    return tb.prune_dates(s.articles, as_of)


def coverage_funnel(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, scope: str = config.HOME_SCOPE) -> DataFrame:
    """Per gauge entry: field matches before and after the topic filter."""
    utc(spark)
    s = load_setup(spark, base_dir)
    return dg.coverage_funnel(_scanned(s, as_of), s.gauge_entries, s.topic, scope)


def foreign_coverage(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """On-topic foreign matches per chosen gauge company."""
    utc(spark)
    s = load_setup(spark, base_dir)
    return dg.foreign_coverage(_scanned(s, as_of), s.gauge_entries, s.topic)


def topical_volume(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of on-topic home rows in the window's partition dates."""
    utc(spark)
    t = tb.Tables(spark, base_dir)
    return dg.topical_volume(tb.prune_dates(t.articles, as_of), pp.rule_pattern(t.match_rules, config.TOPIC_RULE))


def coverage_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The coverage sections as one table: home funnel, foreign companies, home volume."""
    utc(spark)
    s = load_setup(spark, base_dir)
    return dg.coverage_run(_scanned(s, as_of), s.gauge_entries, s.topic)


def _default_terms(s, n: int, scanned: DataFrame | None = None):
    """Example search terms: patterns of the gauge entries most found in the window's home rows.

    One small aggregate ranks the entries by home field matches (ties by
    label); only the first n rows reach the driver.
    """
    if scanned is not None:
        top = (
            dg.coverage_counts(scanned, s.gauge_entries, s.topic, config.HOME_SCOPE)
            .where(F.col("no_filter") > 0)
            .orderBy(F.col("no_filter").desc(), F.col("label").asc())
            .limit(n)
            .collect()
        )
        by_label = {e.label: e.pattern for e in s.gauge_entries}
        terms = [by_label[r["label"]] for r in top]
        if terms:
            return terms
    pool = sorted(s.gauge_entries, key=lambda e: e.label)
    return [e.pattern for e in pool[:n]]


def field_provenance(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, term: str | None = None) -> DataFrame:
    """Rows per combination of fields in which a term appears, for home rows."""
    utc(spark)
    s = load_setup(spark, base_dir)
    scanned = _scanned(s, as_of)
    return dg.field_provenance(scanned, term or _default_terms(s, 1, scanned)[0])


def top_organizations(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = 30) -> DataFrame:
    """The most frequent first-listed organizations of on-topic home rows."""
    utc(spark)
    s = load_setup(spark, base_dir)
    return dg.top_organizations(_scanned(s, as_of), s.topic, n)


def sample_mentions(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, term: str | None = None, n: int = 5) -> DataFrame:
    """A few home rows mentioning a term, for reading by eye."""
    utc(spark)
    s = load_setup(spark, base_dir)
    scanned = _scanned(s, as_of)
    return dg.sample_mentions(scanned, term or _default_terms(s, 1, scanned)[0], n)


def sample_topical(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """A few on-topic home rows, for reading by eye."""
    utc(spark)
    s = load_setup(spark, base_dir)
    return dg.sample_topical(_scanned(s, as_of), s.topic, n)


def explore_run(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, terms=None, provenance_term=None) -> DataFrame:
    """The exploration sections as one table: section, key, url, detail, cnt."""
    utc(spark)
    s = load_setup(spark, base_dir)
    scanned = _scanned(s, as_of)
    terms = list(terms or _default_terms(s, 2, scanned))
    provenance_term = provenance_term or terms[0]
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    parts = [
        dg.top_organizations(scanned, s.topic).select(
            F.lit("top_organizations").alias("section"), F.col("org").alias("key"), none_s.alias("url"),
            none_s.alias("detail"), F.col("cnt").cast("long").alias("cnt"))
    ]
    for term in terms:
        parts.append(dg.sample_mentions(scanned, term).select(
            F.lit("sample_mentions " + term).alias("section"), F.col("record_id").alias("key"), "url",
            F.col("themes_head").alias("detail"), none_l.alias("cnt")))
    parts.append(dg.sample_topical(scanned, s.topic).select(
        F.lit("sample_topical").alias("section"), F.col("record_id").alias("key"), "url",
        F.col("tone_head").alias("detail"), none_l.alias("cnt")))
    parts.append(dg.field_provenance(scanned, provenance_term).select(
        F.lit("field_provenance " + provenance_term).alias("section"), F.col("fields").alias("key"), none_s.alias("url"),
        F.concat_ws(",", *[F.coalesce(F.col(n).cast("string"), F.lit("null")) for n in dg.FLAG_NAMES]).alias("detail"),
        F.col("cnt").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- digests -----------------------------------------------------------------------


def ranking_digest(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, **texts) -> DataFrame:
    """Post text of each published ranking within the character budget."""
    return dgt.ranking_digest(ranking_run(spark, base_dir, as_of, publish=False), **texts)


def gauge_digest(spark: SparkSession, base_dir: str, first_day=None, last_day=None, **texts) -> DataFrame:
    """Post text of each scheduled gauge of a range."""
    reports = rolling_reports(spark, base_dir, first_day, last_day).where(F.col("kind") == "gauge")
    return dgt.gauge_digest(reports, **texts)


# --- data quality -------------------------------------------------------------------


def validate_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counts per delivery date; nothing removed."""
    return ql.validate_articles(tb.Tables(spark, base_dir).articles)


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record ids delivered more than once, with copies and versions."""
    return ql.duplicate_records(tb.Tables(spark, base_dir).articles)


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery date, records dated earlier or later than their partition."""
    return ql.late_deliveries(tb.Tables(spark, base_dir).articles)


def repeated_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urls delivered under several record ids, with their time spread."""
    utc(spark)
    return ql.repeated_urls(tb.Tables(spark, base_dir).articles)


# --- whole history --------------------------------------------------------------------


def _history_hits(spark, base_dir, with_domain=True, all_rows=False):
    utc(spark)
    s = load_setup(spark, base_dir)
    if all_rows:
        rows = s.articles.withColumn("record_time", tx.record_time()).where(F.col("record_time").isNotNull())
    else:
        rows = hs.usable_history(s.articles, s.topic)
    return hs.company_hits(rows, s.company_entries, s.context, s.suffix_lookup if with_domain else None)


def daily_company_tone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits, mean tone and domains per day, scope and company over the whole history."""
    return hs.daily_company_tone(_history_hits(spark, base_dir))


def company_tone_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of each company's mean tone."""
    return hs.company_tone_change(daily_company_tone(spark, base_dir))


def tone_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily one-point tone bins of usable on-topic rows per scope."""
    utc(spark)
    t = tb.Tables(spark, base_dir)
    return hs.tone_histogram(hs.usable_history(t.articles, pp.rule_pattern(t.match_rules, config.TOPIC_RULE)))


def company_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last match and active days of each company."""
    return hs.company_first_seen(_history_hits(spark, base_dir, with_domain=False, all_rows=True))


def organization_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mention and row counts of every organization of on-topic home rows."""
    t = tb.Tables(spark, base_dir)
    return hs.organization_mentions(t.articles, pp.rule_pattern(t.match_rules, config.TOPIC_RULE))


def registered_domain_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, on-topic share, outlet names and time span per registered domain."""
    utc(spark)
    t = tb.Tables(spark, base_dir)
    return hs.registered_domain_volume(t.articles, t.suffixes, pp.rule_pattern(t.match_rules, config.TOPIC_RULE))


def outlet_country_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rows per outlet country through the lookup."""
    utc(spark)
    t = tb.Tables(spark, base_dir)
    return hs.outlet_country_volume(t.articles, t.suffixes, t.outlets, pp.rule_pattern(t.match_rules, config.TOPIC_RULE))


def lookup_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered domains missing from the outlet country lookup."""
    t = tb.Tables(spark, base_dir)
    return hs.lookup_gaps(t.articles, t.suffixes, t.outlets)


def company_top_domains(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The domains supplying most hits of each company, with their share."""
    return hs.company_top_domains(_history_hits(spark, base_dir), k)


def comention_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of companies hit by the same article, with counts and tone."""
    utc(spark)
    s = load_setup(spark, base_dir)
    rows = rp.matched_rows(s, s.articles, with_gauge=False, with_domain=False)
    return gr.pair_stats(rows.withColumnRenamed("e_hits", "labels"))


def comention_components(spark: SparkSession, base_dir: str, min_rows: int = 5) -> DataFrame:
    """Groups of companies linked by frequent co-mentions."""
    pairs = comention_pairs(spark, base_dir)
    edges = pairs.groupBy("label_a", "label_b").agg(F.sum("n_rows").alias("n")).where(F.col("n") >= min_rows)
    return gr.connected_components(edges.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))


# --- estimates -----------------------------------------------------------------------


def approx_domain_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct domains per company and scope."""
    hits = _history_hits(spark, base_dir)
    return hits.groupBy("scope", "label").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.approx_count_distinct("domain", 0.01).cast("long").alias("n_domains_est"),
    )


def approx_tone_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of tone per company and scope."""
    hits = _history_hits(spark, base_dir, with_domain=False)
    q = F.percentile_approx("tone", [0.5, 0.9], 10000)
    return hits.groupBy("scope", "label").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "scope", "label", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90")
    )


def approx_top_organizations(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n most mentioned organization names; counted exactly after map-side combining."""
    m = organization_mentions(spark, base_dir)
    return m.orderBy(F.col("n_mentions").desc(), F.col("name").asc()).limit(n).select(
        "name", F.col("n_mentions").alias("est_mentions")
    )


def approx_distinct_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct outlet names per day."""
    utc(spark)
    rows = tb.Tables(spark, base_dir).articles.withColumn("_rt", tx.record_time()).where(F.col("_rt").isNotNull())
    return rows.groupBy(F.to_date("_rt").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("source", 0.01).cast("long").alias("n_sources_est"),
    )


# --- checks of the report rules ----------------------------------------------------------


def ambiguous_context_effect(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many window hits the context requirement removes per ambiguous company."""
    utc(spark)
    return ex.ambiguous_context_effect(load_setup(spark, base_dir), as_of)


def cross_field_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gauge entry, rows matched only across two joined fields."""
    return ex.cross_field_matches(load_setup(spark, base_dir))


def keyword_overlap(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairs of gauge entries hit by the same window row."""
    utc(spark)
    return ex.keyword_overlap(load_setup(spark, base_dir), as_of)


def distinct_article_count(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gauge hits against the distinct rows, ids and urls behind them."""
    utc(spark)
    return ex.distinct_article_count(load_setup(spark, base_dir), as_of)


def country_scope_ranking(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, home: str = config.HOME_COUNTRY,
                          foreign=config.FOREIGN_COUNTRIES) -> DataFrame:
    """Rankings with scope from the outlet country of the registered domain."""
    utc(spark)
    return ex.country_scope_ranking(load_setup(spark, base_dir), as_of, home, foreign)


# --- report store ------------------------------------------------------------------------


def backfill_reports(spark: SparkSession, base_dir: str, first_day=None, last_day=None, out_dir: str | None = None) -> DataFrame:
    """Every scheduled report of the range, written as JSON by kind and day; returns the records."""
    utc(spark)
    s = load_setup(spark, base_dir)
    first_day, last_day = _range(s, first_day, last_day)
    rows = materialize(rp.rolling_reports(s, first_day, last_day))
    sk.write_reports(rows, out_dir or sk.default_store(spark, "moodlens/backfill"), tag_format="yyyyMMdd")
    return rows


def write_reports(spark: SparkSession, base_dir: str, first_day=None, last_day=None, out_dir: str | None = None) -> DataFrame:
    """Report records plus post texts, written by kind and time tag; returns the folder read back."""
    utc(spark)
    s = load_setup(spark, base_dir)
    first_day, last_day = _range(s, first_day, last_day)
    rows = materialize(rp.rolling_reports(s, first_day, last_day))
    ranked = rows.where(F.col("kind") == "ranking")
    gauge_text = dgt.gauge_digest(rows.where(F.col("kind") == "gauge"))
    rank_text = dgt.ranking_digest(ranked, by=["slot", "as_of"])
    digests = gauge_text.select("slot", "as_of", F.lit(None).cast("string").alias("scope"),
                                F.lit(None).cast("string").alias("direction"), "text").unionByName(
        rank_text.select("slot", "as_of", "scope", "direction", "text")).withColumn("kind", F.lit("digest"))
    path = out_dir or sk.default_store(spark, "moodlens/report_records")
    sk.write_reports(rows.unionByName(digests, allowMissingColumns=True), path)
    return sk.read_reports(spark, path)


def archive_reports(spark: SparkSession, base_dir: str, first_day=None, last_day=None, out_dir: str | None = None) -> DataFrame:
    """Save the full document behind every scheduled report of a range; returns the archive's entries, one row each."""
    utc(spark)
    s = load_setup(spark, base_dir)
    first_day, last_day = _range(s, first_day, last_day)
    path = out_dir or sk.default_store(spark, "moodlens/archive")
    sk.write_archive(ar.documents(s, first_day, last_day), path)
    return ar.entries(sk.read_archive(spark, path))


def update_report_totals(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Bring the hourly totals behind all gauges and rankings up to date; reads only new or changed delivery dates."""
    utc(spark)
    s = load_setup(spark, base_dir)
    store = store or sk.default_store(spark, f"moodlens/totals_{hashlib.sha1(base_dir.encode()).hexdigest()[:12]}")
    tt.update(s, store)
    return snapshots.read(spark, store, tt.TOTALS)


def upsert_reports(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Store the first part of the range, then merge a batch overlapping it and covering the rest."""
    import uuid
    from datetime import timedelta

    utc(spark)
    s = load_setup(spark, base_dir)
    d0, d1 = data_days(s.articles)
    mid = d0 + (d1 - d0) / 2
    store = store or sk.default_store(spark, f"moodlens/report_store_{uuid.uuid4().hex[:8]}")
    sk.upsert_reports(rp.rolling_reports(s, d0, mid), store)
    return sk.upsert_reports(rp.rolling_reports(s, max(d0, mid - timedelta(days=2)), d1), store)


def skip_rate_by_slot(spark: SparkSession, base_dir: str, first_day=None, last_day=None) -> DataFrame:
    """How often each ranking slot was published or skipped, and why."""
    rows = rolling_reports(spark, base_dir, first_day, last_day).where(F.col("kind") == "ranking")
    runs = rows.select("slot", "as_of", "status", "reason").distinct()
    return runs.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "published").alias("n_published"),
        F.count_if(F.col("reason") == "support").alias("n_skipped_support"),
        F.count_if(F.col("reason") == "sign").alias("n_skipped_sign"),
    )


def band_history(spark: SparkSession, base_dir: str, first_day=None, last_day=None) -> DataFrame:
    """How often each gauge slot and scope fell into each mood band."""
    rows = rolling_reports(spark, base_dir, first_day, last_day).where(F.col("kind") == "gauge")
    return rows.groupBy("slot", "scope", "band").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("current").alias("mean_current")
    )
