"""Gauge and ranking reports, for one report time or for every scheduled time of a range.

A single run reads the partition dates of its window. A range is done in one pass: each usable article row is matched
once, its hits are added up by hour of the record time, and the hours are then added up in every scheduled window that
contains them. Record times are compared as text and each window keeps its own partition dates, so every window's rows
equal a single run at that time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens import config, schemas
from moodlens.functions import text as tx
from moodlens.operators import gauge as gg
from moodlens.operators import ranking as rk
from moodlens.operators.domains import with_registered_domain
from moodlens.operators.matching import hits_of, match_entities, match_keywords
from moodlens.operators.prepare import usable, usable_rows
from moodlens.operators.util import literal_rows, materialize, pairs_frame, scopes_frame
from moodlens.plans.setup import Setup

HIT_KEEP = ["record_id", "url", "scope", "tone"]


# --- one report time -----------------------------------------------------------


def gauge_hits(s: Setup, as_of, hours: int = config.WINDOW_HOURS, cap: bool = False,
               limit: float = config.TONE_LIMIT) -> DataFrame:
    rows = usable_rows(s.articles, s.topic, as_of, hours, limit, cap=cap)
    return match_keywords(rows, s.gauge_entries, keep=HIT_KEEP)


def keyword_stats_at(s: Setup, as_of, hours: int = config.WINDOW_HOURS, cap: bool = False) -> DataFrame:
    return gg.keyword_stats(gauge_hits(s, as_of, hours, cap))


def gauge_value_at(s: Setup, as_of, min_articles: int = config.GAUGE_MIN_ARTICLES, cap: bool = False,
                   limit: float = config.TONE_LIMIT) -> DataFrame:
    stats = gg.keyword_stats(gauge_hits(s, as_of, cap=cap, limit=limit))
    return gg.gauge_value(stats, scopes_frame(s.spark), min_articles=min_articles)


def gauge_report(s: Setup, as_of) -> DataFrame:
    """Both scopes' gauge with band and dial."""
    return gg.with_band(gauge_value_at(s, as_of))


def entity_hits(s: Setup, as_of, hours: int = config.WINDOW_HOURS) -> DataFrame:
    """Company hits of the window's usable rows, each with the registered domain of its url.

    The domain is derived before matching, on the narrow row plan, so the
    suffix joins stay map-side broadcast joins next to the scan.
    """
    rows = with_registered_domain(usable_rows(s.articles, s.topic, as_of, hours), s.suffix_lookup)
    return match_entities(rows, s.company_entries, s.context, keep=HIT_KEEP + ["domain"])


def entity_stats_at(s: Setup, as_of) -> DataFrame:
    return rk.entity_stats(entity_hits(s, as_of))


def ranking_grid(s: Setup, scope: str | None = None, direction: str | None = None) -> DataFrame:
    g = pairs_frame(s.spark)
    if scope is not None:
        g = g.where(F.col("scope") == scope)
    if direction is not None:
        g = g.where(F.col("direction") == direction)
    return g


def ranking_report(s: Setup, as_of, scope: str | None = None, direction: str | None = None) -> DataFrame:
    """Published rankings or skip records for all four pairs, or the one asked for.

    The per-company statistics (one row per scope and company) are
    materialized once, because the gates, the top ten and the skip rows all
    read them.
    """
    return rk.ranking_rows(materialize(entity_stats_at(s, as_of)), ranking_grid(s, scope, direction))


# --- every scheduled time of a range --------------------------------------------


def schedule_rows(s: Setup) -> list[dict]:
    """The report timetable, a configuration table."""
    return [r.asDict() for r in s.timetable.collect()]


def _window_candidates(slots: list[dict], rt: Column, hours: int) -> Column:
    """(slot, kind, scope, direction, as_of) of every slot time from the record's day to the last day within hours."""
    day = F.to_date(rt).cast("timestamp")
    items = []
    for offset in range(-(-hours // 24) + 1):
        for sl in slots:
            as_of = day + F.make_dt_interval(F.lit(offset), F.lit(int(sl["hour"])))
            items.append(
                F.struct(
                    F.lit(sl["slot"]).alias("slot"),
                    F.lit(sl["kind"]).alias("kind"),
                    F.lit(sl.get("scope")).cast("string").alias("slot_scope"),
                    F.lit(sl.get("direction")).cast("string").alias("slot_direction"),
                    as_of.alias("as_of"),
                )
            )
    return F.array(*items)


def in_windows(rows: DataFrame, slots: list[dict], hours: int = config.WINDOW_HOURS) -> DataFrame:
    """Each row once per scheduled window whose time span holds its record_time; for streams, which have no day range."""
    w, rt = F.col("_w"), F.col("record_time")
    span = F.make_dt_interval(F.lit(0), F.lit(hours))
    found = rows.withColumn("_w", F.explode(_window_candidates(slots, rt, hours)))
    return found.where((rt >= w["as_of"] - span) & (rt <= w["as_of"])).select("*", "_w.*").drop("_w")


def range_prune(articles: DataFrame, first_day, last_day, hours: int = config.WINDOW_HOURS) -> DataFrame:
    """Partition dates any window of the range can read."""
    d0 = tx.to_timestamp(first_day) - timedelta(hours=hours)
    d1 = tx.to_timestamp(last_day).date()
    return articles.where(F.col("partition_date").between(F.lit(d0.date()), F.lit(d1)))


def matched_rows(s: Setup, articles: DataFrame, with_gauge: bool = True, with_entities: bool = True,
                 limit: float = config.TONE_LIMIT, with_domain: bool = True) -> DataFrame:
    """Usable rows with the labels of their gauge hits (g_hits) and company hits (e_hits), matched once."""
    rows = usable(articles.withColumns({"record_time": tx.record_time(), "scope": tx.scope(), "tone": tx.tone()}), s.topic, limit)
    if with_entities and with_domain:
        rows = with_registered_domain(rows, s.suffix_lookup)
    else:
        rows = rows.withColumn("domain", F.lit(None).cast("string"))
    rows = rows.withColumn("text", tx.search_text())
    cols = ["record_id", "partition_date", "record_time", "url", "scope", "tone", "domain"]
    # Both dictionaries are searched for at once; only gauge entries have an origin, and none of them needs context.
    entries = s.gauge_entries * with_gauge + s.company_entries * with_entities
    rows = rows.withColumn("_hits", hits_of("text", entries, s.context))
    if with_gauge:
        cols.append(F.filter("_hits", lambda h: h["origin"].isNotNull())["label"].alias("g_hits"))
    if with_entities:
        cols.append(F.filter("_hits", lambda h: h["origin"].isNull())["label"].alias("e_hits"))
    return rows.select(*cols)


def _slot_hits(s: Setup, articles: DataFrame, slots: list[dict]) -> DataFrame:
    """Matched rows for the report kinds of the slots, once per hit, each hit (_h) with its kind, label and ranking domain.

    Rows without hits drop out here. A filter on the hits would be moved below the matching and run it again.
    """
    kinds = {sl["kind"] for sl in slots}
    rows = matched_rows(s, articles, with_gauge="gauge" in kinds, with_entities="ranking" in kinds)

    def of_kind(kind: str, labels: str, domain: Column) -> Column:
        return F.transform(labels, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("label"), domain.alias("domain")))

    hits = [of_kind("gauge", "g_hits", F.lit(None).cast("string"))] * ("gauge" in kinds)
    hits += [of_kind("ranking", "e_hits", F.col("domain"))] * ("ranking" in kinds)
    return rows.select("record_id", "partition_date", "record_time", "scope", "tone", F.explode(F.concat(*hits)).alias("_h"))


def window_hits(s: Setup, articles: DataFrame, slots: list[dict], hours: int = config.WINDOW_HOURS) -> DataFrame:
    """One row per (scheduled window, usable row, hit label): slot, kind, as_of, scope, tone, domain, label.

    Rows of ranking windows are kept only in the slot's own scope. No
    aggregation happens here, so a stream can use it as it is.
    """
    win = in_windows(_slot_hits(s, articles, slots), slots, hours).where(F.col("kind") == F.col("_h.kind"))
    win = win.where((F.col("kind") != "ranking") | (F.col("scope") == F.col("slot_scope")))
    return win.select("slot", "kind", "as_of", "scope", "tone", "_h.domain", "_h.label")


def hourly_hits(s: Setup, articles: DataFrame, slots: list[dict], use_partitions: bool = True) -> DataFrame:
    """Hits added up by hour: (kind, day, hour, scope, label, domain) with their number and total tone.

    `day` is the partition date, or the record's own without partitions. `hour` is text that lies between the same
    full hours as the record times it stands for. Records exactly on the hour are apart, as windows include both ends.
    """
    stamp, full = tx.stamp(), F.lit("0000")
    hour, rest = F.substring(stamp, 1, 10), F.substring(stamp, 11, 4)
    hour = F.when(rest < full, hour).when(rest == full, stamp).otherwise(F.concat(hour, F.lit("~")))
    day = F.col("partition_date") if use_partitions else F.to_date("record_time")
    return _slot_hits(s, articles, slots).select(day.alias("day"), hour.alias("hour"), "scope", "tone", "_h").groupBy(
        "_h.kind", "day", "hour", "scope", "_h.label", "_h.domain"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("tone").alias("total"))


def scheduled(s: Setup, slots: list[dict], first_day, last_day) -> DataFrame:
    """Every slot on every day of the range: slot, kind, slot_scope, slot_direction, as_of."""
    rows = [(sl["slot"], int(sl["hour"]), sl["kind"], sl.get("scope"), sl.get("direction")) for sl in slots]
    table = literal_rows(s.spark, rows, "slot string, hour int, kind string, slot_scope string, slot_direction string")
    days = F.sequence(*[F.lit(tx.to_timestamp(d).date()) for d in (first_day, last_day)])
    as_of = F.col("day").cast("timestamp") + F.make_dt_interval(F.lit(0), F.col("hour"))
    return table.withColumn("day", F.explode(days)).withColumn("as_of", as_of).drop("day", "hour")


def window_stats(s: Setup, first_day, last_day, slots: list[dict] | None = None,
                 hours: int = config.WINDOW_HOURS, use_partitions: bool = True, hits: DataFrame | None = None) -> DataFrame:
    """Statistics of every scheduled window of the range, for both report kinds.

    Keys: slot, kind, as_of, scope, label. Gauge windows carry avg_tone and
    n_articles; ranking windows (only the slot's scope) also distinct domains
    and the largest domain. With ``hits``, in the form of ``hourly_hits``, no article is read.
    """
    slots = slots if slots is not None else schedule_rows(s)
    if hits is None:
        source = range_prune(s.articles, first_day, last_day, hours) if use_partitions else s.articles
        hits = hourly_hits(s, source, slots, use_partitions)
    start = F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(hours))
    windows = scheduled(s, slots, first_day, last_day).select(
        "slot", "kind", "slot_scope", "as_of", F.explode(F.sequence(F.to_date(start), F.to_date("as_of"))).alias("day"),
        F.date_format(start, tx.STAMP_FORMAT).alias("from"), F.date_format("as_of", tx.STAMP_FORMAT).alias("to"),
    )
    return (
        hits.join(windows, ["kind", "day"])
        .where(F.col("hour").between(F.col("from"), F.col("to")))
        .where((F.col("kind") != "ranking") | (F.col("scope") == F.col("slot_scope")))
        .groupBy("slot", "kind", "as_of", "scope", "label")
        .agg(
            F.sum("n").alias("n_articles"),
            (F.sum("total") / F.sum("n")).alias("avg_tone"),
            F.count_distinct("domain").alias("n_domains"),
            F.max("domain").alias("top_domain"),
        )
    )


def slot_grid(s: Setup, slots: list[dict], first_day, last_day) -> tuple[DataFrame, DataFrame]:
    """All (slot, as_of, scope) of gauge slots and (slot, as_of, scope, direction) of ranking slots."""
    every = scheduled(s, slots, first_day, last_day)
    scopes = F.explode(F.array(*[F.lit(x) for x in config.SCOPES])).alias("scope")
    ranking = every.where("kind = 'ranking'").select(
        "slot", "as_of", F.col("slot_scope").alias("scope"), F.col("slot_direction").alias("direction")
    )
    return every.where("kind = 'gauge'").select("slot", "as_of", scopes), ranking


def _report_columns(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
            for n, t in schemas.REPORT_FIELDS
        ]
    )


def gauge_records(stats: DataFrame, gauge_grid: DataFrame, min_articles: int = config.GAUGE_MIN_ARTICLES) -> DataFrame:
    kw = stats.where(F.col("kind") == "gauge").select(
        "slot", "as_of", "scope", "label", F.col("avg_tone").alias("tone_avg"), "n_articles"
    )
    value = gg.gauge_value(kw, gauge_grid, by=["slot", "as_of"], min_articles=min_articles)
    return _report_columns(gg.with_band(value).withColumn("kind", F.lit("gauge")))


def ranking_records(stats: DataFrame, rank_grid: DataFrame) -> DataFrame:
    ent = stats.where(F.col("kind") == "ranking").drop("kind")
    rows = rk.ranking_rows(ent, rank_grid, by=["slot", "as_of"])
    return _report_columns(rows.withColumn("kind", F.lit("ranking")))


def rolling_reports(s: Setup, first_day, last_day, hours: int = config.WINDOW_HOURS,
                    use_partitions: bool = True) -> DataFrame:
    """Every scheduled gauge and ranking of the range in one pass, as report records.

    Without ``use_partitions`` window membership is by record time alone, as
    for a stream.
    """
    slots = schedule_rows(s)
    stats = materialize(window_stats(s, first_day, last_day, slots, hours, use_partitions))
    gauge_grid, rank_grid = slot_grid(s, slots, first_day, last_day)
    return gauge_records(stats, gauge_grid).unionByName(ranking_records(stats, rank_grid))


def hourly_gauge(s: Setup, first_day, last_day, hours: int = config.WINDOW_HOURS) -> DataFrame:
    """The trailing gauge of both scopes at every whole hour of the range."""
    slots = [{"slot": f"h{h:02d}", "hour": h, "kind": "gauge"} for h in range(24)]
    stats = window_stats(s, first_day, last_day, slots, hours)
    grid, _ = slot_grid(s, slots, first_day, last_day)
    kw = stats.select("slot", "as_of", "scope", "label", F.col("avg_tone").alias("tone_avg"), "n_articles")
    value = gg.gauge_value(kw, grid, by=["slot", "as_of"])
    return value.select("as_of", "scope", "current", "n_articles", "n_keywords", "n_keywords_total")
