"""The market-mood gauge: per-entry statistics, then the unweighted gauge per scope.

Every function takes ``by``, extra grouping keys such as ``["slot", "as_of"]``,
so the same code serves one report time and a whole range of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens import config
from moodlens.operators.util import round2


def keyword_stats(hits: DataFrame, by=()) -> DataFrame:
    """Per scope and entry: mean tone and number of hits (repeated rows count again)."""
    return hits.groupBy(*by, "scope", "label").agg(
        F.avg("tone").alias("tone_avg"), F.count(F.lit(1)).alias("n_articles")
    )


def gauge_value(stats: DataFrame, grid: DataFrame, by=(), min_articles: int = config.GAUGE_MIN_ARTICLES) -> DataFrame:
    """Second-level gauge per scope, one row for every row of ``grid`` (keys and scope).

    ``current`` is the mean of the entry means with at least ``min_articles``
    hits, each entry weighing the same, rounded to 2 decimals; ``n_articles``
    sums the hits of all entries.
    """
    ok = F.col("n_articles") >= min_articles
    per_scope = stats.groupBy(*by, "scope").agg(
        F.avg(F.when(ok, F.col("tone_avg"))).alias("_mean"),
        F.sum("n_articles").alias("_n"),
        F.count_if(ok).alias("_k"),
        F.count(F.lit(1)).alias("_kt"),
    )
    out = grid.join(per_scope, [*by, "scope"], "left")
    return out.select(
        *grid.columns,
        round2(F.col("_mean")).alias("current"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_articles"),
        F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("n_keywords"),
        F.coalesce(F.col("_kt"), F.lit(0)).cast("long").alias("n_keywords_total"),
    )


def band(current) -> "F.Column":
    """Mood band 1..5 closed on the right at -3, -1, 1 and 3; NULL for no data."""
    c = F.col(current) if isinstance(current, str) else current
    return (
        F.when(c <= -3, 1).when(c <= -1, 2).when(c <= 1, 3).when(c <= 3, 4).when(c.isNotNull(), 5).cast("int")
    )


def dial(current, limit: float = config.DIAL_LIMIT) -> "F.Column":
    """Needle position: the value limited to [-limit, limit], 0 for no data."""
    c = F.col(current) if isinstance(current, str) else current
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), F.coalesce(c, F.lit(0.0)))).cast("double")


def with_band(df: DataFrame, current: str = "current") -> DataFrame:
    return df.withColumn("band", band(current)).withColumn("dial", dial(current))


def gauge_floor(gauge: DataFrame, floor: int = config.GAUGE_FLOOR) -> DataFrame:
    """Whether each scope's gauge has enough hits to be shown."""
    shown = (F.col("n_articles") >= floor) & F.col("current").isNotNull()
    return gauge.select(
        "scope", "current", "n_articles", shown.alias("shown"), F.when(shown, F.col("current")).alias("current_shown")
    )
