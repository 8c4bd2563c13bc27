"""Hourly totals behind all gauges and rankings, kept by delivery date.

Articles are matched once, when their delivery date is new or has changed. Every report over past days is then added up
from the totals, without reading the articles again.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens import config
from moodlens.operators.util import materialize
from moodlens.plans import reports as rp
from moodlens.plans.setup import Setup
from moodlens.sources import snapshots

KEYS = ("kind", "partition_date", "hour", "on_hour", "scope", "label", "domain")
TOTALS = """kind string, partition_date date, hour timestamp, on_hour boolean, scope string, label string, domain string,
    n_hits bigint, tone_sum double"""


def hourly_totals(s: Setup, articles: DataFrame) -> DataFrame:
    """Hits and tones of the usable articles, added up by delivery date, hour, scope, label and (for companies) domain.

    Reports include both ends of their window, so records exactly on the hour are counted apart (on_hour).
    """
    rows = rp.matched_rows(s, articles).where("record_time is not null")
    hour = F.date_trunc("hour", "record_time")

    def of_kind(kind: str, labels: str, domain) -> F.Column:
        return F.transform(labels, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("label"), domain.alias("domain")))

    hits = F.concat(of_kind("gauge", "g_hits", F.lit(None).cast("string")), of_kind("ranking", "e_hits", F.col("domain")))
    return rows.select(
        "partition_date", hour.alias("hour"), (hour == F.col("record_time")).alias("on_hour"), "scope", "tone", F.explode(hits).alias("_h")
    ).select("*", "_h.*").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_hits"), F.sum("tone").alias("tone_sum"))


def settings(s: Setup) -> str:
    """A digest of everything but the articles that the totals depend on."""
    suffixes = sorted(r[0] for r in s.suffixes.collect())
    known = [list(map(repr, s.gauge_entries)), list(map(repr, s.company_entries)), s.topic, s.context, suffixes, config.TONE_LIMIT, config.HOME_SUFFIX]
    return hashlib.sha256(json.dumps(known).encode()).hexdigest()


def delivered(articles: DataFrame) -> dict[str, str]:
    """Each delivery date with a digest of the files that hold its rows; reads no other column."""
    files = articles.select("partition_date", F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("string")).alias("file")).distinct()
    found = files.groupBy("partition_date").agg(F.sha2(F.array_join(F.sort_array(F.collect_set("file")), "\n"), 256).alias("files"))
    return {str(r["partition_date"]): r["files"] for r in found.collect()}


def update(s: Setup, store: str) -> list[str]:
    """Bring the stored totals up to date; returns the delivery dates that were read.

    Only dates that are new or whose files have changed are read, and each replaces its totals as a whole. A change of a
    dictionary or rule rebuilds all dates. A failed update leaves the totals as they were.
    """
    now, about = delivered(s.articles), {"settings": settings(s)}
    before = snapshots.latest(s.spark, store)
    known = before.about.get("dates", {}) if before.about.get("settings") == about["settings"] else {}
    changed = sorted(d for d, files in now.items() if known.get(d) != files)
    gone = set(before.parts) - set(now)
    if changed or gone or not before.number:
        dates = F.col("partition_date").isin([F.lit(d).cast("date") for d in changed]) if changed else F.lit(False)
        snapshots.replace(hourly_totals(s, s.articles.where(dates)), store, F.col("partition_date"), gone | set(changed), about | {"dates": now})
    return changed


def rolling_reports(s: Setup, totals: DataFrame, first_day, last_day) -> DataFrame:
    """Every scheduled report of a range from stored totals, equal to one computed from the articles."""
    slots = rp.schedule_rows(s)
    stamp = F.date_format("hour", "yyyyMMddHH")
    hits = totals.select(
        "kind", F.col("partition_date").alias("day"), F.concat(stamp, F.when(F.col("on_hour"), "0000").otherwise("~")).alias("hour"),
        "scope", "label", "domain", F.col("n_hits").alias("n"), F.col("tone_sum").alias("total"))
    stats = materialize(rp.window_stats(s, first_day, last_day, slots, hits=hits))
    gauge_grid, rank_grid = rp.slot_grid(s, slots, first_day, last_day)
    return rp.gauge_records(stats, gauge_grid).unionByName(rp.ranking_records(stats, rank_grid))
