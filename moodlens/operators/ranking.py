"""Company rankings: per-company statistics, support, gates and the top ten.

As in the gauge, ``by`` holds extra grouping keys, so one plan ranks a single
report time or every scheduled time of a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens import config

STAT_COLUMNS = ("n_articles", "avg_tone", "n_domains", "top_domain")
RANK_COLUMNS = (
    "status", "reason", "count", "rank", "label", "avg_tone", "n_articles", "n_domains", "top_domain", "single_source",
)


def entity_stats(hits: DataFrame, by=()) -> DataFrame:
    """Per scope and company: hits, mean tone, distinct domains and the largest domain.

    ``top_domain`` is the alphabetically largest domain, not the most frequent.
    """
    return hits.groupBy(*by, "scope", "label").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("tone").alias("avg_tone"),
        F.count_distinct("domain").alias("n_domains"),
        F.max("domain").alias("top_domain"),
    )


def min_support(stats: DataFrame, n: int = config.RANKING_MIN_SUPPORT) -> DataFrame:
    return stats.where(F.col("n_articles") >= n)


def single_source(stats: DataFrame) -> DataFrame:
    """Flag supported companies whose hits all come from one domain; removes nothing."""
    return stats.withColumn("flagged", (F.col("n_domains") == 1) & (F.col("n_articles") > 1))


def _direction():
    return F.when(F.col("avg_tone") >= 0, F.lit("positive")).otherwise(F.lit("negative"))


def ranking_status(supported: DataFrame, grid: DataFrame, by=(), quorum: int = config.RANKING_QUORUM) -> DataFrame:
    """For every row of ``grid`` (keys, scope, direction): published, or skipped and why.

    Gates in order: fewer than ``quorum`` supported companies ('support'),
    then fewer than ``quorum`` of the requested sign ('sign').
    """
    counts = supported.groupBy(*by, "scope").agg(
        F.count(F.lit(1)).alias("_sup"),
        F.count_if(F.col("avg_tone") >= 0).alias("_pos"),
        F.count_if(F.col("avg_tone") < 0).alias("_neg"),
    )
    j = grid.join(counts, [*by, "scope"], "left")
    n_sup = F.coalesce(F.col("_sup"), F.lit(0)).cast("long")
    n_cand = F.coalesce(
        F.when(F.col("direction") == "positive", F.col("_pos")).otherwise(F.col("_neg")), F.lit(0)
    ).cast("long")
    skipped_support = n_sup < quorum
    skipped_sign = ~skipped_support & (n_cand < quorum)
    return j.select(
        *grid.columns,
        (skipped_support | skipped_sign).alias("skipped"),
        F.when(skipped_support, F.lit("support")).when(skipped_sign, F.lit("sign")).alias("reason"),
        n_sup.alias("n_supported"),
        n_cand.alias("n_candidates"),
    )


def top_entities(supported: DataFrame, grid: DataFrame, by=(), n: int = config.RANKING_LENGTH) -> DataFrame:
    """First n companies of each direction: positive by tone descending, negative ascending.

    Zero counts as positive; ties go to the smaller label; no quorum here.
    The per-partition limit lets Spark keep only n rows per group before the
    final sort.
    """
    cand = supported.withColumn("direction", _direction()).join(grid, [*by, "scope", "direction"], "left_semi")
    key = F.when(F.col("direction") == "positive", -F.col("avg_tone")).otherwise(F.col("avg_tone"))
    w = Window.partitionBy(*by, "scope", "direction").orderBy(key.asc(), F.col("label").asc())
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def ranking_rows(
    stats: DataFrame,
    grid: DataFrame,
    by=(),
    min_articles: int = config.RANKING_MIN_SUPPORT,
    quorum: int = config.RANKING_QUORUM,
    n: int = config.RANKING_LENGTH,
) -> DataFrame:
    """Published rankings and skip records for every row of ``grid``.

    A published pair gives one row per ranked company with ``count`` = all
    candidates of its sign; a skipped pair gives one row with the reason, the
    count that failed, and NULL company columns.
    """
    supported = min_support(stats, min_articles)
    status = ranking_status(supported, grid, by, quorum)
    keys = [*by, "scope", "direction"]
    published = status.where(~F.col("skipped")).select(*keys, "n_candidates")
    top = top_entities(supported, grid, by, n).join(published, keys, "inner")
    top_rows = top.select(
        *keys,
        F.lit("published").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        F.col("n_candidates").alias("count"),
        "rank",
        "label",
        "avg_tone",
        "n_articles",
        "n_domains",
        "top_domain",
        ((F.col("n_domains") == 1) & (F.col("n_articles") > 1)).alias("single_source"),
    )
    skip_rows = status.where(F.col("skipped")).select(
        *keys,
        F.lit("skipped").alias("status"),
        F.col("reason"),
        F.when(F.col("reason") == "support", F.col("n_supported")).otherwise(F.col("n_candidates")).alias("count"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("double").alias("avg_tone"),
        F.lit(None).cast("long").alias("n_articles"),
        F.lit(None).cast("long").alias("n_domains"),
        F.lit(None).cast("string").alias("top_domain"),
        F.lit(None).cast("boolean").alias("single_source"),
    )
    return top_rows.unionByName(skip_rows)


def ranking_summary(stats: DataFrame, grid: DataFrame, by=(), min_articles=config.RANKING_MIN_SUPPORT,
                    quorum=config.RANKING_QUORUM, n=config.RANKING_LENGTH) -> DataFrame:
    """Totals shown with each ranking: all hits, qualified companies and the leader."""
    keys = [*by, "scope", "direction"]
    totals = stats.groupBy(*by, "scope").agg(F.sum("n_articles").alias("_total"))
    supported = min_support(stats, min_articles)
    status = ranking_status(supported, grid, by, quorum)
    leaders = top_entities(supported, grid, by, n).where(F.col("rank") == 1).select(*keys, F.col("label").alias("_leader"))
    out = status.join(totals, [*by, "scope"], "left").join(leaders, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_articles"),
        F.col("n_candidates").alias("total_companies_qualified"),
        F.when(~F.col("skipped"), F.col("_leader")).alias("leader"),
    )


def source_share(hits: DataFrame, by=(), min_articles: int = config.RANKING_MIN_SUPPORT,
                 cap: float = config.SOURCE_SHARE_CAP) -> DataFrame:
    """Supported companies where one domain supplies more than ``cap`` of the hits.

    Hits are counted per (company, domain) first, so a hot company with a
    single domain becomes one partial count per task before any shuffle.
    """
    per_domain = hits.groupBy(*by, "scope", "label", "domain").agg(F.count(F.lit(1)).alias("_h"))
    main_key = F.when(F.col("domain").isNotNull(), F.struct((-F.col("_h")).alias("h"), F.col("domain").alias("d")))
    agg = per_domain.groupBy(*by, "scope", "label").agg(
        F.sum("_h").alias("n_articles"), F.min(main_key).alias("_main")
    ).where(F.col("n_articles") >= min_articles)
    main_hits = (-F.col("_main.h")).cast("long")
    share = F.coalesce(main_hits / F.col("n_articles"), F.lit(0.0))
    return agg.select(
        *by, "scope", "label", "n_articles",
        F.col("_main.d").alias("main_domain"),
        main_hits.alias("main_hits"),
        share.alias("top_share"),
        (share > cap).alias("flagged"),
    )
