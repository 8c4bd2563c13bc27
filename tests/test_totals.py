"""Stored hourly totals: updates read only what changed, and reports from them equal reports from the articles."""

import os

import pytest
from pyspark.sql import functions as F

from moodlens.plans import jobs, totals
from moodlens.plans import reports as rp
from moodlens.plans.setup import load_setup
from moodlens.sources import sinks, snapshots

SMALL = ("outlets", "suffixes", "companies", "keywords", "gauge_tickers", "match_rules", "timetable")


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_updates_read_new_and_changed_dates_only(spark, data_dir, scratch):
    base, store = os.path.join(data_dir, "sf0.001"), f"{scratch}/totals"
    for name in SMALL:
        os.symlink(f"{base}/{name}.parquet", f"{scratch}/{name}.parquet")
    table, source = f"{scratch}/articles.parquet", spark.read.parquet(f"{base}/articles.parquet")
    add = lambda rows: rows.repartition(1).write.mode("append").partitionBy("partition_date").parquet(table)
    jobs.utc(spark)
    add(source.where("partition_date <= '2025-09-10'"))
    first = totals.update(load_setup(spark, scratch), store)
    assert len(first) == 10 and totals.update(load_setup(spark, scratch), store) == []
    add(source.where("partition_date = '2025-09-11' or partition_date = '2025-09-03'"))  # one new date, one delivered again
    s = load_setup(spark, scratch)
    assert totals.update(s, store) == ["2025-09-03", "2025-09-11"]
    kept = snapshots.read(spark, store, totals.TOTALS)
    assert _norm(kept.collect()) == _norm(totals.hourly_totals(s, s.articles).select(*kept.columns).collect())
    got = totals.rolling_reports(s, kept, "2025-09-02", "2025-09-11")
    assert _norm(got.collect()) == _norm(rp.rolling_reports(s, "2025-09-02", "2025-09-11").collect())
    s.company_entries = s.company_entries[1:]
    assert len(totals.update(s, store)) == 11  # another dictionary: all dates


def test_a_stopped_merge_leaves_the_store_as_it_was(spark, data_dir, scratch, monkeypatch):
    s = load_setup(spark, os.path.join(data_dir, "sf0.001"))
    reports = rp.rolling_reports(s, "2025-09-03", "2025-09-04").cache()
    before = _norm(sinks.upsert_reports(reports, scratch).collect())

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(snapshots, "_publish", stopped)
    with pytest.raises(RuntimeError):
        sinks.upsert_reports(reports.withColumn("count", F.lit(0).cast("long")), scratch)
    assert _norm(snapshots.read(spark, scratch, reports.schema).collect()) == before
