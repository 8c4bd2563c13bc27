"""Dictionaries and rules of one run, read once and checked before any article is scanned."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodlens import config
from moodlens.operators import matching as mt
from moodlens.operators.prepare import rule_patterns
from moodlens.sources.tables import Tables


@dataclass
class Setup:
    spark: SparkSession
    articles: DataFrame
    suffixes: DataFrame
    topic: str
    context: str
    gauge_entries: list
    company_entries: list
    timetable: DataFrame | None = None
    outlets: DataFrame | None = None
    companies: DataFrame | None = None
    gauge_dict: DataFrame | None = None
    _suffix_lookup: object = None

    @property
    def suffix_lookup(self):
        """The suffix table prepared for registered-domain joins, built on first use."""
        if self._suffix_lookup is None:
            from moodlens.operators.domains import SuffixLookup

            self._suffix_lookup = SuffixLookup(self.suffixes)
        return self._suffix_lookup


def load_setup(spark: SparkSession, base_dir: str) -> Setup:
    """Read the tables of ``base_dir`` and check every dictionary pattern."""
    t = Tables(spark, base_dir)
    rules = rule_patterns(t.match_rules)
    topic, context = rules[config.TOPIC_RULE], rules[config.CONTEXT_RULE]
    gauge_dict = mt.gauge_dictionary(t.keywords, t.companies, t.gauge_tickers)
    gauge_entries = mt.collect_entries(gauge_dict)
    company_entries = mt.collect_entries(t.companies)
    mt.check_entries(spark, gauge_entries + company_entries, context)
    mt.check_entries(spark, [mt.Entry("<topic>", topic)])
    return Setup(
        spark=spark,
        articles=t.articles,
        suffixes=t.suffixes,
        topic=topic,
        context=context,
        gauge_entries=gauge_entries,
        company_entries=company_entries,
        timetable=t.timetable,
        outlets=t.outlets,
        companies=t.companies,
        gauge_dict=gauge_dict,
    )
