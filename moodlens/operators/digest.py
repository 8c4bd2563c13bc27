"""Post texts for gauges and rankings, built with Spark expressions.

The ranking text has a character budget: numbered lines are added in rank
order while the text stays within ``limit - reserve``. Line lengths are
positive, so the running length is increasing and "stop at the first line that
does not fit" is the same as keeping lines whose running total fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens import config

RANKING_HEADER = "Most {direction} coverage, {scope}\n"
RANKING_FOOTER = "Tone of news coverage; not investment advice."
GAUGE_HEADER = "Market mood"
GAUGE_FOOTER = "Tone of news coverage; not investment advice."
UNIT = "articles"
SCOPE_NAMES = {config.HOME_SCOPE: "Home", config.FOREIGN_SCOPE: "Foreign"}


def signed2(c: Column) -> Column:
    """Signed value with 2 decimals, rounded from the exact binary value ('+1.50', '-0.25')."""
    body = F.format_number(c, 2)
    return F.when(c.isNull(), F.lit(None)).when(body.startswith("-"), body).otherwise(F.concat(F.lit("+"), body))


def ranking_digest(
    ranked: DataFrame,
    header: str = RANKING_HEADER,
    footer: str = RANKING_FOOTER,
    unit: str = UNIT,
    limit: int = config.DIGEST_LIMIT,
    reserve: int = config.DIGEST_RESERVE,
    by=(),
) -> DataFrame:
    """One text per published (keys, scope, direction) of ranking rows; skips give none.

    ``header`` may use ``{scope}`` and ``{direction}``.
    """
    keys = [*by, "scope", "direction"]
    pub = ranked.where((F.col("status") == "published") & F.col("rank").isNotNull())
    head = F.replace(F.replace(F.lit(header), F.lit("{scope}"), F.col("scope")), F.lit("{direction}"), F.col("direction"))
    line = F.concat(
        F.col("rank").cast("string"), F.lit(". "), F.col("label"), F.lit(": "), signed2(F.col("avg_tone")),
        F.lit(" ("), F.col("n_articles").cast("string"), F.lit(f" {unit})\n"),
    )
    w = Window.partitionBy(*keys).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = pub.select(*keys, "rank", head.alias("_head"), line.alias("_line")).withColumn(
        "_run", F.sum(F.length("_line")).over(w)
    )
    fits = F.length("_head") + F.col("_run") + reserve <= limit
    grouped = lines.groupBy(*keys).agg(
        F.first("_head").alias("_head"),
        F.sort_array(F.collect_list(F.when(fits, F.struct("rank", "_line")))).alias("_kept"),
    )
    body = F.array_join(F.transform("_kept", lambda s: s["_line"]), "")
    text = F.concat(F.col("_head"), body, F.lit("\n" + footer))
    cut = F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit - 3), F.lit("..."))).otherwise(text)
    return grouped.select(*keys, cut.alias("text"), F.size("_kept").cast("int").alias("n_lines"))


def gauge_digest(
    gauges: DataFrame,
    header: str = GAUGE_HEADER,
    footer: str = GAUGE_FOOTER,
    unit: str = UNIT,
    home_name: str = SCOPE_NAMES[config.HOME_SCOPE],
    foreign_name: str = SCOPE_NAMES[config.FOREIGN_SCOPE],
    band_names=config.BAND_NAMES,
    by=("slot", "as_of"),
) -> DataFrame:
    """One text per report of gauge rows (keys, scope, current, n_articles, band)."""
    names = F.create_map(*[x for i, n in enumerate(band_names[:5], start=1) for x in (F.lit(i), F.lit(n))])
    band_name = F.coalesce(names[F.col("band")], F.lit(band_names[5]))
    value = F.coalesce(signed2(F.col("current")), F.lit("N/A"))
    part = F.concat(
        F.when(F.col("scope") == config.HOME_SCOPE, F.lit(home_name)).otherwise(F.lit(foreign_name)),
        F.lit(": "), value, F.lit(" ("), band_name, F.lit(")\n  "),
        F.format_number(F.col("n_articles"), 0), F.lit(f" {unit}\n\n"),
    )
    parts = gauges.groupBy(*by).agg(
        F.max(F.when(F.col("scope") == config.HOME_SCOPE, part)).alias("_home"),
        F.max(F.when(F.col("scope") == config.FOREIGN_SCOPE, part)).alias("_foreign"),
    )
    stamp = F.concat(F.date_format("as_of", "dd.MM.yyyy HH:mm"), F.lit(" UTC"))
    text = F.concat(
        F.lit(header + "\n"), stamp, F.lit("\n\n"),
        F.coalesce("_home", F.lit("")), F.coalesce("_foreign", F.lit("")), F.lit(footer),
    )
    return parts.select(*by, text.alias("text"))
