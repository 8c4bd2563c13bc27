"""Checks of the report rules at one report time: context, overlaps, counting, country scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens import config
from moodlens.functions import text as tx
from moodlens.functions.match import passes
from moodlens.operators import ranking as rk
from moodlens.operators.domains import with_registered_domain
from moodlens.operators.graph import pair_stats
from moodlens.operators.outlets import primary_country
from moodlens.operators.matching import hits_of, match_entities, match_plain_and_context, near
from moodlens.operators.prepare import topic_condition, usable_rows, window_condition
from moodlens.operators.util import scopes_frame
from moodlens.plans.reports import ranking_grid
from moodlens.plans.setup import Setup
from moodlens.sources.tables import prune_dates


def ambiguous_context_effect(s: Setup, as_of) -> DataFrame:
    """Per ambiguous company: window hits of its pattern, and how many the context keeps."""
    rows = usable_rows(s.articles, s.topic, as_of)
    hits = match_plain_and_context(rows, s.company_entries, s.context, keep=["scope"])
    return hits.groupBy("scope", "label").agg(
        F.count(F.lit(1)).alias("n_pattern"), F.count_if("with_context").alias("n_with_context")
    ).select(
        "scope", "label", "n_pattern", "n_with_context",
        (F.col("n_pattern") - F.col("n_with_context")).alias("n_removed"),
        (F.col("n_with_context") / F.col("n_pattern")).alias("share_kept"),
    )


def cross_field_matches(s: Setup) -> DataFrame:
    """Per gauge entry: rows matched in the joined text, in some single field, and only across fields."""
    lowered = s.articles.select(
        tx.search_text().alias("_text"), *[tx.lower_text(f).alias(f"_f_{f}") for f, _, _ in tx.FIELD_FLAGS]
    )

    def flagged(e):
        in_field = F.greatest(*[F.coalesce(passes(F.col(f"_f_{f}"), e["tests"]), F.lit(False)) for f, _, _ in tx.FIELD_FLAGS])
        return F.struct(e["label"].alias("label"), passes(F.col("_text"), e["tests"]).alias("t"), in_field.alias("f"))

    hits = lowered.select(F.explode(F.transform(near(F.col("_text"), s.gauge_entries), flagged)).alias("_m")).select("_m.*")
    counts = hits.groupBy("label").agg(
        F.count_if("t").alias("n_text"), F.count_if("f").alias("n_field"), F.count_if(F.col("t") & ~F.col("f")).alias("n_cross")
    )
    labels = s.spark.createDataFrame([(e.label,) for e in s.gauge_entries], "label string").distinct()
    return labels.join(counts, "label", "left").select(
        "label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_text", "n_field", "n_cross")]
    )


def _gauge_labelled(s: Setup, as_of) -> DataFrame:
    """Window rows with the labels of the gauge entries they hit."""
    return usable_rows(s.articles, s.topic, as_of).select(
        "record_id", "url", "scope", "tone", hits_of("text", s.gauge_entries)["label"].alias("labels")
    )


def keyword_overlap(s: Setup, as_of) -> DataFrame:
    """Pairs of gauge entries hit by the same window row, per scope."""
    return pair_stats(_gauge_labelled(s, as_of), tone_name="mean_tone")


def distinct_article_count(s: Setup, as_of) -> DataFrame:
    """Hits counted by the gauge against the distinct rows, record ids and urls behind them."""
    hit_rows = _gauge_labelled(s, as_of).withColumn("n_hit", F.size("labels")).where("n_hit > 0")
    agg = hit_rows.groupBy("scope").agg(
        F.sum("n_hit").cast("long").alias("n_hits"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        F.count_distinct("url").alias("n_urls"),
    )
    return scopes_frame(s.spark).join(agg, "scope", "left").select(
        "scope", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_hits", "n_rows", "n_records", "n_urls")]
    )


def country_scope_ranking(s: Setup, as_of, home: str = config.HOME_COUNTRY,
                          foreign=config.FOREIGN_COUNTRIES) -> DataFrame:
    """Rankings whose scope comes from the outlet country of the registered domain."""
    rows = (
        prune_dates(s.articles, as_of)
        .where(window_condition(as_of))
        .withColumn("tone", tx.tone())
        .where(F.col("tone").between(-config.TONE_LIMIT, config.TONE_LIMIT))
        .where(topic_condition(s.topic))
    )
    rows = with_registered_domain(rows, s.suffix_lookup)
    lk = primary_country(s.outlets).select("domain", "countrycode")
    cc = F.col("countrycode")
    scoped = rows.join(lk, "domain", "inner").withColumn(
        "scope",
        F.when(cc == home, F.lit(config.HOME_SCOPE)).when(cc.isin(*foreign), F.lit(config.FOREIGN_SCOPE)),
    ).where(F.col("scope").isNotNull())
    hits = match_entities(
        scoped.select("record_id", "scope", "tone", "domain", tx.search_text().alias("text")),
        s.company_entries, s.context, keep=["record_id", "scope", "tone", "domain"],
    )
    return rk.ranking_rows(rk.entity_stats(hits), ranking_grid(s))
