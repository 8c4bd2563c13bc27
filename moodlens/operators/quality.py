"""Data-quality reports on the article table; nothing is removed or changed.

Exact repeats are counted by grouping on all ten columns first (NULL equals
NULL in grouping), so a heavily repeated row collapses map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens import config, schemas
from moodlens.functions import text as tx

COLS = list(schemas.ARTICLE_COLUMNS)


def _versions(articles: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies."""
    return articles.groupBy(*COLS).agg(F.count(F.lit(1)).alias("_copies"))


def validate_articles(articles: DataFrame, limit: float = config.TONE_LIMIT) -> DataFrame:
    v = _versions(articles).withColumn("_tone", tx.tone())
    c = F.col("_copies")

    def n(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("long")

    raw = F.col("tone_raw")
    return v.groupBy("partition_date").agg(
        F.sum(c).cast("long").alias("n_rows"),
        n(tx.record_time().isNull()).alias("n_bad_time"),
        n(raw.isNull() | (raw == "")).alias("n_no_tone"),
        n(raw.isNotNull() & (raw != "") & F.col("_tone").isNull()).alias("n_bad_tone"),
        n(F.col("_tone").isNotNull() & ~F.col("_tone").between(-limit, limit)).alias("n_out_of_range"),
        n(F.col("source").isNull()).alias("n_no_source"),
        n(F.col("themes").isNull() | (F.col("themes") == "")).alias("n_no_themes"),
        (F.sum(c) - F.count(F.lit(1))).cast("long").alias("n_repeats"),
    )


def duplicate_records(articles: DataFrame) -> DataFrame:
    v = _versions(articles)
    return (
        v.groupBy("record_id")
        .agg(
            F.sum("_copies").cast("long").alias("n_copies"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("partition_date").alias("first_partition"),
            F.max("partition_date").alias("last_partition"),
        )
        .where(F.col("n_copies") > 1)
    )


def record_date() -> F.Column:
    s = F.substring("record_id", 1, 8)
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_timestamp(s, F.lit("yyyyMMdd"))).cast("date")


def late_deliveries(articles: DataFrame) -> DataFrame:
    rows = articles.select("partition_date", record_date().alias("_rd"))
    lag = F.datediff("partition_date", "_rd")
    return rows.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_rd") < F.col("partition_date")).alias("n_late"),
        F.count_if(F.col("_rd") > F.col("partition_date")).alias("n_early"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def repeated_urls(articles: DataFrame) -> DataFrame:
    """Urls delivered under two or more record ids, with their time spread.

    Both distinct counts are planned by Spark as partial aggregates on
    (url, value), so a url with very many rows never sits in one buffer.
    """
    return (
        articles.where(F.col("url").isNotNull())
        .withColumn("_rt", tx.record_time())
        .groupBy("url")
        .agg(
            F.count_distinct("record_id").alias("n_records"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min("_rt").alias("first_seen"),
            F.max("_rt").alias("last_seen"),
            F.count_distinct("source").alias("n_sources"),
        )
        .where(F.col("n_records") >= 2)
    )
