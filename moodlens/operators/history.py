"""Whole-history views: daily company tone, tone distribution, domains and organizations.

These ignore partition dates and report windows and read the whole table.
Company hits come from the same inlined matching as the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens import config
from moodlens.functions import text as tx
from moodlens.operators.domains import with_registered_domain
from moodlens.operators.matching import Entry, match_entities
from moodlens.operators.outlets import primary_country
from moodlens.operators.prepare import topic_condition, usable


def usable_history(articles: DataFrame, topic_pattern: str, limit: float = config.TONE_LIMIT) -> DataFrame:
    """Rows with a scope that pass the topic filter and the tone limit; record_time is NULL where it isn't valid."""
    return usable(articles.withColumns({"record_time": tx.record_time(), "scope": tx.scope(), "tone": tx.tone()}), topic_pattern, limit)


def company_hits(rows: DataFrame, entries: list[Entry], context: str, suffixes: DataFrame | None = None,
                 keep=("record_id", "record_time", "url", "scope", "tone", "source")) -> DataFrame:
    if suffixes is not None:
        rows = with_registered_domain(rows, suffixes)
        keep = list(keep) + ["domain"]
    keep = [c for c in keep if c in rows.columns]
    return match_entities(rows.withColumn("text", tx.search_text()), entries, context, keep=keep)


def daily_company_tone(hits: DataFrame) -> DataFrame:
    return hits.where("record_time is not null").groupBy(F.to_date("record_time").alias("day"), "scope", "label").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("tone").alias("avg_tone"),
        F.count_distinct("domain").alias("n_domains"),
    )


def company_tone_change(daily: DataFrame) -> DataFrame:
    """Change against the same company's calendar day before; a gap gives NULL."""
    w = Window.partitionBy("scope", "label").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev = F.lag("avg_tone").over(w)
    out = daily.select("day", "scope", "label", "avg_tone", prev_day.alias("_pd"), prev.alias("_pv"))
    prev_avg = F.when(F.col("_pd") == F.date_sub("day", 1), F.col("_pv"))
    return out.select("day", "scope", "label", "avg_tone", prev_avg.alias("prev_avg_tone"),
                      (F.col("avg_tone") - prev_avg).alias("change"))


def tone_histogram(rows: DataFrame, limit: float = config.TONE_LIMIT) -> DataFrame:
    """Rows per (day, scope, one-point bin); the top edge falls in the last bin."""
    top = int(limit) - 1
    b = F.least(F.floor("tone"), F.lit(top)).cast("int")
    return rows.where("record_time is not null").groupBy(F.to_date("record_time").alias("day"), "scope", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )


def company_first_seen(hits: DataFrame) -> DataFrame:
    return hits.groupBy("label").agg(
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
        F.min(F.struct("record_time", "record_id"))["record_id"].alias("first_record_id"),
        F.count_distinct(F.to_date("record_time")).alias("n_days"),
        F.count(F.lit(1)).alias("n_hits"),
    )


def organization_items(rows: DataFrame, keep=()) -> DataFrame:
    """One row per non-empty ';' item of organizations, with its name and a first-in-row flag.

    The name is the text before the last comma when only digits follow it.
    The flag lets one pass count both mentions and rows.
    """
    items = F.filter(F.split("organizations", ";", -1), lambda x: x != "")
    names = F.transform(items, lambda x: F.when(x.rlike(",[0-9]+$"), F.regexp_extract(x, "^(.*),[0-9]+$", 1)).otherwise(x))
    flagged = F.transform(
        names, lambda x, i: F.struct(x.alias("name"), (F.array_position(names, x) == i + 1).alias("first"))
    )
    return rows.select(*keep, F.explode(flagged).alias("_i")).select(*keep, "_i.name", "_i.first")


def organization_mentions(articles: DataFrame, topic_pattern: str) -> DataFrame:
    rows = articles.where(tx.is_home() & F.col("organizations").isNotNull() & topic_condition(topic_pattern))
    return organization_items(rows).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_mentions"), F.count_if("first").alias("n_rows")
    )


def registered_domain_volume(articles: DataFrame, suffixes: DataFrame, topic_pattern: str) -> DataFrame:
    rows = with_registered_domain(
        articles.select("url", "source", "themes", tx.record_time().alias("record_time")), suffixes
    )
    return rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(topic_condition(topic_pattern)).alias("n_on_topic"),
        F.count_distinct("source").alias("n_sources"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    )


def outlet_country_volume(articles: DataFrame, suffixes: DataFrame, outlets: DataFrame, topic_pattern: str) -> DataFrame:
    rows = articles.select("url", "themes", tx.record_time().alias("record_time")).where(
        F.col("record_time").isNotNull()
    )
    rows = with_registered_domain(rows, suffixes)
    lk = primary_country(outlets).select("domain", "countrycode")
    joined = rows.join(lk, "domain", "left")
    return joined.groupBy(F.to_date("record_time").alias("day"), "countrycode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(topic_condition(topic_pattern)).alias("n_on_topic")
    )


def lookup_gaps(articles: DataFrame, suffixes: DataFrame, outlets: DataFrame) -> DataFrame:
    rows = with_registered_domain(articles.select("url", "source"), suffixes).where(F.col("domain").isNotNull())
    gaps = rows.join(primary_country(outlets).select("domain"), "domain", "left_anti")
    return gaps.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source").alias("n_sources"),
        F.min("source").alias("example_source"),
    )


def company_top_domains(hits: DataFrame, k: int = 3) -> DataFrame:
    """The k domains with most hits per (scope, company), with their share of all its hits."""
    per = hits.groupBy("scope", "label", "domain").agg(F.count(F.lit(1)).alias("n_hits"))
    total = Window.partitionBy("scope", "label")
    ranked = per.withColumn("_total", F.sum("n_hits").over(total)).where(F.col("domain").isNotNull())
    w = Window.partitionBy("scope", "label").orderBy(F.col("n_hits").desc(), F.col("domain").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("scope", "label", "rank", "domain", "n_hits", (F.col("n_hits") / F.col("_total")).alias("share"))
    )
