"""Coverage and exploration diagnostics over the two partition dates of a window.

These read whole dates with no time or tone filter, as the dictionary
maintainers use them: which entries find articles, which are lost to the
topic filter, and in which fields a name appears.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens import config
from moodlens.functions import text as tx
from moodlens.functions.match import matches
from moodlens.operators.matching import Entry, field_flags
from moodlens.operators.prepare import topic_condition

FLAG_NAMES = [name for _, name, _ in tx.FIELD_FLAGS]


def _entries_frame(spark, entries: list[Entry]) -> DataFrame:
    return spark.createDataFrame([(e.label, e.origin) for e in entries], "label string, origin string")


def _with_counts(entries: DataFrame, counts: DataFrame, how: str = "left") -> DataFrame:
    """Entries with their counts; a market term and a company of the same name are apart."""
    theirs = counts.withColumnsRenamed({"label": "_label", "origin": "_origin"})
    same = F.col("label").eqNullSafe(F.col("_label")) & F.col("origin").eqNullSafe(F.col("_origin"))
    return entries.join(theirs, same, how)


def coverage_counts(scanned: DataFrame, entries: list[Entry], topic_pattern: str, scope: str) -> DataFrame:
    """Per entry: field matches in the scope, before and after the topic filter (zero rows kept)."""
    rows = scanned.withColumn("_scope", tx.scope()).where(F.col("_scope") == scope).withColumn(
        "_on_topic", topic_condition(topic_pattern)
    )
    hits = field_flags(rows, entries, ["_on_topic"])
    counts = hits.groupBy("label", "origin").agg(
        F.count(F.lit(1)).alias("no_filter"), F.count_if(F.col("_on_topic")).alias("with_filter")
    )
    spark = scanned.sparkSession
    return _with_counts(_entries_frame(spark, entries), counts).select(
        "label",
        "origin",
        F.coalesce("no_filter", F.lit(0)).cast("long").alias("no_filter"),
        F.coalesce("with_filter", F.lit(0)).cast("long").alias("with_filter"),
    )


def coverage_funnel(scanned: DataFrame, entries: list[Entry], topic_pattern: str,
                    scope: str = config.HOME_SCOPE) -> DataFrame:
    c = coverage_counts(scanned, entries, topic_pattern, scope)
    return c.select(
        "label",
        "no_filter",
        "with_filter",
        F.when(F.col("no_filter") > 0, F.col("with_filter") * 100.0 / F.col("no_filter")).alias("pct"),
        ((F.col("no_filter") > 0) & (F.col("with_filter") == 0)).alias("all_lost"),
    )


def foreign_coverage(scanned: DataFrame, entries: list[Entry], topic_pattern: str) -> DataFrame:
    chosen = [e for e in entries if e.origin == "company"]
    c = coverage_counts(scanned, chosen, topic_pattern, config.FOREIGN_SCOPE)
    return c.where(F.col("with_filter") > 0).select("label", F.col("with_filter").alias("articles"))


def topical_volume(scanned: DataFrame, topic_pattern: str) -> DataFrame:
    return scanned.where(tx.is_home() & topic_condition(topic_pattern)).agg(F.count(F.lit(1)).alias("n"))


def coverage_run(scanned: DataFrame, entries: list[Entry], topic_pattern: str) -> DataFrame:
    """The three coverage sections in one table: home funnel, foreign companies, home volume.

    Both matching sections come from one scan: each row is matched once per
    field and entry, and the counts are split by scope afterwards.
    """
    rows = scanned.withColumn("_scope", tx.scope()).where(F.col("_scope").isNotNull()).withColumn(
        "_on_topic", topic_condition(topic_pattern)
    )
    hits = field_flags(rows, entries, ["_scope", "_on_topic"])
    counts = hits.groupBy("_scope", "label", "origin").agg(
        F.count(F.lit(1)).alias("no_filter"), F.count_if(F.col("_on_topic")).alias("with_filter")
    )
    spark = scanned.sparkSession
    ent = _entries_frame(spark, entries)
    home = _with_counts(ent, counts.where(F.col("_scope") == config.HOME_SCOPE)).select(
        F.lit("home").alias("section"),
        "label",
        F.coalesce("no_filter", F.lit(0)).cast("long").alias("no_filter"),
        F.coalesce("with_filter", F.lit(0)).cast("long").alias("with_filter"),
    )
    home = home.select(
        "section", "label", "no_filter", "with_filter",
        F.when(F.col("no_filter") > 0, F.col("with_filter") * 100.0 / F.col("no_filter")).alias("pct"),
        ((F.col("no_filter") > 0) & (F.col("with_filter") == 0)).alias("all_lost"),
    )
    foreign = (
        _with_counts(ent.where(F.col("origin") == "company"), counts.where(F.col("_scope") == config.FOREIGN_SCOPE), "inner")
        .where(F.col("with_filter") > 0)
        .select(
            F.lit("foreign").alias("section"),
            "label",
            F.lit(None).cast("long").alias("no_filter"),
            F.col("with_filter").cast("long"),
            F.lit(None).cast("double").alias("pct"),
            F.lit(None).cast("boolean").alias("all_lost"),
        )
    )
    total = topical_volume(scanned, topic_pattern).select(
        F.lit("total").alias("section"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("long").alias("no_filter"),
        F.col("n").cast("long").alias("with_filter"),
        F.lit(None).cast("double").alias("pct"),
        F.lit(None).cast("boolean").alias("all_lost"),
    )
    return home.unionByName(foreign).unionByName(total)


def field_provenance(scanned: DataFrame, term: str) -> DataFrame:
    """For home rows matching ``term`` in some single field: rows per combination of field flags."""
    home = scanned.where(tx.is_home())
    flags = field_flags(home, [Entry(term, term)], [])
    names = F.concat_ws(
        ", ",
        *[F.when(F.col(name), F.lit(short)) for _, name, short in tx.FIELD_FLAGS],
    )
    return flags.groupBy(*FLAG_NAMES).agg(F.count(F.lit(1)).alias("cnt")).withColumn("fields", names)


def first_organization() -> F.Column:
    """First non-empty run of characters other than ';', verbatim; NULL if none."""
    return F.regexp_substr(F.col("organizations"), F.lit("[^;]+"))


def top_organizations(scanned: DataFrame, topic_pattern: str, n: int = 30) -> DataFrame:
    """The n most frequent first-listed organizations of on-topic home rows."""
    orgs = (
        scanned.where(tx.is_home() & F.col("organizations").isNotNull() & topic_condition(topic_pattern))
        .select(first_organization().alias("org"))
        .where(F.col("org").isNotNull() & (F.length("org") > 2))
    )
    counted = orgs.groupBy("org").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.orderBy(F.col("cnt").desc(), F.col("org").asc()).limit(n)


def sample_mentions(scanned: DataFrame, term: str, n: int = 5) -> DataFrame:
    """Up to n home rows mentioning ``term`` in some field, for reading by eye."""
    home = scanned.where(tx.is_home())
    hit = reduce(or_, [F.coalesce(matches(tx.lower_text(f), term), F.lit(False)) for f, _, _ in tx.FIELD_FLAGS])
    return (
        home.where(hit)
        .select("record_id", "url", F.substring("themes", 1, 300).alias("themes_head"), "tone_raw")
        .orderBy("record_id", "url")
        .limit(n)
    )


def sample_topical(scanned: DataFrame, topic_pattern: str, n: int = 10) -> DataFrame:
    """Up to n on-topic home rows with url and the start of the raw tone."""
    return (
        scanned.where(tx.is_home() & topic_condition(topic_pattern))
        .select("record_id", "url", F.substring("tone_raw", 1, 20).alias("tone_head"))
        .orderBy("record_id", "url")
        .limit(n)
    )
