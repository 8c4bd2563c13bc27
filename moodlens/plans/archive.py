"""The full document behind every scheduled report, and its entries as rows.

A document holds what its report was computed with, its totals and outcome, and the statistics of all keywords or
companies, also of those the report doesn't show. So a figure can be traced later without reading the articles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens import config
from moodlens.operators.util import materialize
from moodlens.plans import reports as rp
from moodlens.plans.setup import Setup

ENTRY = ("scope", "label", "n_articles", "avg_tone", "n_domains", "top_domain", "rank")
GAUGE = ("scope", "current", "n_articles", "n_keywords", "n_keywords_total", "band", "dial")


def _parameters(min_articles: int, quorum: int | None = None, length: int | None = None):
    return F.struct(
        F.lit(config.WINDOW_HOURS).alias("hours"), F.lit(config.TONE_LIMIT).alias("tone_limit"), F.lit(min_articles).alias("min_articles"),
        F.lit(quorum).cast("int").alias("quorum"), F.lit(length).cast("int").alias("length"))


def _totals():
    return F.struct(F.coalesce("n_articles", F.lit(0)).alias("n_articles"), F.coalesce("n_labels", F.lit(0)).alias("n_labels"))


def documents(s: Setup, first_day, last_day) -> DataFrame:
    """One document per kind, scope, direction and report time of the range; slots alike in these share one.

    The statistics of all windows come from one pass over the articles. A list of entries is bounded by the dictionary.
    """
    alike = {(sl["kind"], sl["scope"], sl["direction"], sl["hour"]): sl for sl in rp.schedule_rows(s)}
    slots = list(alike.values())
    stats = materialize(rp.window_stats(s, first_day, last_day, slots))
    gauge_grid, rank_grid = rp.slot_grid(s, slots, first_day, last_day)
    return gauge_documents(stats, gauge_grid).unionByName(ranking_documents(stats, rank_grid), allowMissingColumns=True)


def gauge_documents(stats: DataFrame, grid: DataFrame) -> DataFrame:
    """Both scopes' gauge with the statistics of every keyword found."""
    none = {"n_domains": F.lit(None).cast("long"), "top_domain": F.lit(None).cast("string"), "rank": F.lit(None).cast("int")}
    found = stats.where("kind = 'gauge'").withColumns(none).groupBy("slot", "as_of").agg(
        F.sum("n_articles").alias("n_articles"), F.count(F.lit(1)).alias("n_labels"), F.sort_array(F.collect_list(F.struct(*ENTRY))).alias("entries"))
    gauges = rp.gauge_records(stats, grid).groupBy("slot", "as_of").agg(F.sort_array(F.collect_list(F.struct(*GAUGE)), asc=False).alias("gauges"))
    return gauges.join(found, ["slot", "as_of"], "left").select(
        F.lit("gauge").alias("kind"), "as_of", F.lit(None).cast("string").alias("scope"), F.lit(None).cast("string").alias("direction"),
        _parameters(config.GAUGE_MIN_ARTICLES).alias("parameters"), _totals().alias("totals"), "gauges", "entries")


def ranking_documents(stats: DataFrame, grid: DataFrame) -> DataFrame:
    """A ranking's outcome; if it was published, with every company found in its scope, ranked or not."""
    keys = ["slot", "as_of", "scope", "direction"]
    records = materialize(rp.ranking_records(stats, grid))
    outcome = records.select(*keys, "status", "reason", "count").distinct()
    ranks = records.where("rank is not null").select(*keys, "label", "rank")
    found = stats.where("kind = 'ranking'").drop("kind").join(grid, ["slot", "as_of", "scope"]).join(ranks, [*keys, "label"], "left")
    found = found.groupBy(*keys).agg(
        F.sum("n_articles").alias("n_articles"), F.count(F.lit(1)).alias("n_labels"), F.sort_array(F.collect_list(F.struct(*ENTRY))).alias("entries"))
    return outcome.join(found, keys, "left").select(
        F.lit("ranking").alias("kind"), "as_of", "scope", "direction",
        _parameters(config.RANKING_MIN_SUPPORT, config.RANKING_QUORUM, config.RANKING_LENGTH).alias("parameters"), _totals().alias("totals"),
        "status", "reason", "count", F.when(F.col("status") == "published", F.col("entries")).alias("entries"))


def entries(archive: DataFrame) -> DataFrame:
    """The entries of archived documents, one row each; a document without any gives one row without a label."""
    e = F.col("_e")
    return archive.withColumn("_e", F.explode_outer("entries")).select(
        "kind", "as_of", F.coalesce(e["scope"], F.col("scope")).alias("scope"), "direction", "status", e["label"].alias("label"),
        e["n_articles"].alias("n_articles"), e["avg_tone"].alias("avg_tone"), e["n_domains"].alias("n_domains"),
        e["top_domain"].alias("top_domain"), e["rank"].alias("rank"))
