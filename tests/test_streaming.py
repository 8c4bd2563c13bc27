"""Streams over files that arrive in two deliveries, with a restart in between.

The final results must equal one batch pass over everything (record-time
windows, nothing late enough to drop), and ingestion must store every row once.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from moodlens.plans import jobs, reports as rp
from moodlens.plans.setup import load_setup
from moodlens.streaming import jobs as sj

LATE = 24 * 45


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def delivered(spark, data_dir, tmp_path_factory):
    """A copy of the small tables whose articles are split into two deliveries of two files each."""
    base = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path_factory.mktemp("stream"))
    tables = os.path.join(root, "tables")
    os.makedirs(tables)
    for name in ("companies", "keywords", "gauge_tickers", "outlets", "suffixes", "match_rules", "timetable"):
        shutil.copy(os.path.join(base, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    arts = spark.read.parquet(os.path.join(base, "articles.parquet"))
    early = arts.where(F.col("partition_date") < "2025-09-15")
    late = arts.where(F.col("partition_date") >= "2025-09-15")
    early.repartition(2).write.parquet(os.path.join(root, "first"))
    late.repartition(2).write.parquet(os.path.join(root, "second"))
    arts.coalesce(1).write.parquet(os.path.join(tables, "articles.parquet"))
    return root, tables


def _deliver(root, part, incoming):
    os.makedirs(incoming, exist_ok=True)
    for f in os.listdir(os.path.join(root, part)):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(root, part, f), os.path.join(incoming, f"{part}-{f}"))


def record_days(s):
    """First and last day of the record times."""
    ends = s.articles.agg(F.min("record_id"), F.max("record_id")).first()
    return [f"{x[:4]}-{x[4:6]}-{x[6:8]}" for x in ends]


def test_each_report_is_appended_once_across_a_restart(spark, delivered):
    """Stopped between two deliveries, with files one by one; closed reports never change, and together equal one batch run."""
    root, tables = delivered
    incoming, work = os.path.join(root, "incoming_reports"), os.path.join(root, "work_reports")
    run = lambda **more: sj.stream_reports(spark, tables, 24 * 5, work=work, source=incoming, file_glob="*.parquet", **more)
    _deliver(root, "first", incoming)
    early = _norm(run(max_files_per_trigger=1, close=False).collect())
    _deliver(root, "second", incoming)
    got = run()
    everything = _norm(got.collect())
    assert early and set(early) < set(everything) and len(set(everything)) == len(everything)
    assert _norm(run().collect()) == everything
    s = load_setup(spark, tables)
    want = rp.rolling_reports(s, *record_days(s), use_partitions=False)
    assert everything == _norm(want.select(*got.columns).collect())


@pytest.mark.parametrize("kind", ["gauge", "ranking"])
def test_statistics_of_closed_windows(spark, delivered, kind):
    root, tables = delivered
    work = os.path.join(root, f"work_{kind}")
    job = sj.stream_keyword_stats if kind == "gauge" else sj.stream_entity_stats
    assert job(spark, tables, LATE, work=work, close=False).count() == 0
    got = job(spark, tables, LATE, work=work)
    s = load_setup(spark, tables)
    slots = [sl for sl in rp.schedule_rows(s) if sl["kind"] == kind]
    want = rp.window_stats(s, *record_days(s), slots, use_partitions=False).withColumn("tone_avg", F.col("avg_tone"))
    assert _norm(got.collect()) == _norm(want.select(*got.columns).collect())


def test_stream_hourly_volume_matches_batch(spark, delivered):
    root, tables = delivered
    incoming, work = os.path.join(root, "incoming_volume"), os.path.join(root, "work_volume")
    _deliver(root, "first", incoming)
    sj.stream_hourly_volume(spark, tables, LATE, work=work, source=incoming, file_glob="*.parquet")
    _deliver(root, "second", incoming)
    got = sj.stream_hourly_volume(spark, tables, LATE, work=work, source=incoming, file_glob="*.parquet")
    from moodlens.functions import text as tx
    from moodlens.operators.prepare import topic_condition

    s = load_setup(spark, tables)
    a = s.articles.withColumn("rt", tx.record_time()).withColumn("scope", tx.scope()).where(
        F.col("rt").isNotNull() & F.col("scope").isNotNull())
    on = topic_condition(s.topic)
    want = a.groupBy(F.date_trunc("hour", "rt").alias("hour"), "scope").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(on).alias("n_on_topic"),
        F.count_if(on & tx.tone_kept(tx.tone())).alias("n_usable"))
    assert _norm(got.collect()) == _norm(want.select(*got.columns).collect())


def test_ingest_keeps_every_row_once(spark, delivered):
    root, tables = delivered
    incoming, work = os.path.join(root, "incoming_ingest"), os.path.join(root, "work_ingest")
    _deliver(root, "first", incoming)
    sj.ingest_articles(spark, tables, work=work, source=incoming, file_glob="*.parquet")
    _deliver(root, "second", incoming)
    sj.ingest_articles(spark, tables, work=work, source=incoming, file_glob="*.parquet")
    stored = sj.ingest_articles(spark, tables, work=work, source=incoming, file_glob="*.parquet")
    want = jobs.scan_news(spark, tables, "2025-12-31 00:00:00", 24 * 400)
    assert _norm(stored.collect()) == _norm(want.collect())


def test_table_may_be_a_folder(spark, data_dir, scratch):
    import os

    file = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{file}/articles.parquet").write.partitionBy("partition_date").parquet(f"{scratch}/articles.parquet")
    for name in ("outlets", "suffixes", "companies", "keywords", "gauge_tickers", "match_rules", "timetable"):
        os.symlink(f"{file}/{name}.parquet", f"{scratch}/{name}.parquet")
    a, b = (sorted(map(repr, sj.stream_hourly_volume(spark, base).collect())) for base in (file, scratch))
    assert a == b and a
