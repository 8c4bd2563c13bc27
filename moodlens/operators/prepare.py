"""Per-record fields of the articles: window, tone, search text, topic and scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens import config
from moodlens.functions import text as tx
from moodlens.functions.match import matches
from moodlens.sources.tables import prune_dates


def rule_pattern(rules: DataFrame, name: str) -> str:
    """The pattern of one named rule of the small match_rules table."""
    row = rules.where(F.col("rule") == name).select("pattern").limit(2).collect()
    if len(row) != 1:
        raise ValueError(f"match_rules must hold exactly one rule {name!r}")
    return row[0]["pattern"]


def rule_patterns(rules: DataFrame, names=(config.TOPIC_RULE, config.CONTEXT_RULE)) -> dict[str, str]:
    """Several named rules at once (one small read); each must be present exactly once."""
    rows = rules.where(F.col("rule").isin(*names)).select("rule", "pattern").limit(len(names) * 2 + 1).collect()
    out = {}
    for r in rows:
        if r["rule"] in out:
            raise ValueError(f"match_rules holds rule {r['rule']!r} twice")
        out[r["rule"]] = r["pattern"]
    missing = [n for n in names if n not in out]
    if missing:
        raise ValueError(f"match_rules lacks rules {missing}")
    return out


def window_condition(as_of, hours: int = config.WINDOW_HOURS):
    """Record time prefix between the window's ends, written as text; both ends kept."""
    start, end = tx.window_bounds(as_of, hours)
    return tx.stamp().between(F.lit(tx.stamp_of(start)), F.lit(tx.stamp_of(end)))


def in_window(articles: DataFrame, as_of, hours: int = config.WINDOW_HOURS) -> DataFrame:
    """Rows whose record time lies in the closed window ending at as_of."""
    return articles.where(window_condition(as_of, hours))


def with_search_text(articles: DataFrame, name: str = "text") -> DataFrame:
    return articles.withColumn(name, tx.search_text())


def with_tone(articles: DataFrame, name: str = "tone") -> DataFrame:
    return articles.withColumn(name, tx.tone())


def trim_tone(articles: DataFrame, limit: float = config.TONE_LIMIT) -> DataFrame:
    """Drop rows whose tone is missing or beyond the limit; nothing is capped."""
    return with_tone(articles).where(tx.tone_kept("tone", limit))


def topic_condition(topic_pattern: str, themes: str = "themes"):
    """Lower-cased themes contain a match of the topic pattern; NULL themes fail."""
    return F.coalesce(matches(tx.lower_text(themes), topic_pattern), F.lit(False))


def filter_topic(articles: DataFrame, topic_pattern: str) -> DataFrame:
    return articles.where(topic_condition(topic_pattern))


def with_scope(articles: DataFrame, home_suffix: str = config.HOME_SUFFIX, keep_null: bool = False) -> DataFrame:
    """Add scope from the outlet name; rows without a name are left out unless keep_null."""
    out = articles.withColumn("scope", tx.scope("source", home_suffix))
    return out if keep_null else out.where(F.col("scope").isNotNull())


def prepare_articles(
    articles: DataFrame,
    topic_pattern: str,
    as_of,
    hours: int = config.WINDOW_HOURS,
    limit: float = config.TONE_LIMIT,
    home_suffix: str = config.HOME_SUFFIX,
) -> DataFrame:
    """Rows of the window's partition dates with every derived field the reports use."""
    scanned = prune_dates(articles, as_of, hours)
    return scanned.select(
        "record_id",
        "partition_date",
        tx.record_time().alias("record_time"),
        window_condition(as_of, hours).alias("in_window"),
        tx.tone().alias("tone"),
        "tone_raw",
        tx.search_text().alias("text"),
        topic_condition(topic_pattern).alias("on_topic"),
        tx.scope("source", home_suffix).alias("scope"),
        "source",
        "url",
    ).withColumn("kept", tx.tone_kept("tone", limit)).select(
        "record_id", "partition_date", "record_time", "in_window", "tone", "kept",
        "text", "on_topic", "scope", "source", "url",
    )


def usable_rows(
    articles: DataFrame,
    topic_pattern: str,
    as_of,
    hours: int = config.WINDOW_HOURS,
    limit: float = config.TONE_LIMIT,
    home_suffix: str = config.HOME_SUFFIX,
    cap: bool = False,
) -> DataFrame:
    """Rows a report counts: in the window's dates and window, kept, on topic, with a scope.

    With ``cap`` a tone beyond the limit is set to the limit instead of
    dropping the row. Cheap tests come first and the search text is built only
    for the rows that pass them; all of it stays one codegen stage after the scan.
    """
    rows = (
        prune_dates(articles, as_of, hours)
        .where(window_condition(as_of, hours))
        .withColumn("scope", tx.scope("source", home_suffix))
        .withColumn("tone", tx.tone())
    )
    return usable(rows, topic_pattern, limit, cap).select(
        "record_id", "url", "scope", "tone", tx.search_text().alias("text")
    )


def usable(rows: DataFrame, topic_pattern: str, limit: float = config.TONE_LIMIT, cap: bool = False) -> DataFrame:
    """Keep rows with a scope, a usable tone and an on-topic theme (columns scope and tone present)."""
    t = F.col("tone")
    if cap:
        rows = rows.where(t.isNotNull()).withColumn("tone", F.greatest(F.lit(-limit), F.least(F.lit(limit), t)))
    else:
        rows = rows.where(t.between(-limit, limit))
    return rows.where(F.col("scope").isNotNull()).where(topic_condition(topic_pattern))
