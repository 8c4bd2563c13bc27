"""Streaming jobs: window statistics, live volumes, scheduled reports and ingestion.

Window statistics reuse the batch range plan row for row: every usable record
is matched once and counted in each scheduled window that contains it, by
record time only. The aggregation is stateful, with a watermark on the
window's report time. Each window's rows are appended once, when the watermark
has passed its report time, and never change afterwards.

Rows whose report time falls behind the watermark (the newest report time seen
minus ``lateness`` plus the window length) are dropped by Spark, so only
records older than the newest record time minus ``lateness`` can be lost.

A stream that goes on keeps its newest windows open. At the end of finite input
``close`` closes those of the days seen so far: a closing mark, read as a small
stream of its own, moves the watermark to the end of the last day. Records that
arrive later for these days count as late; the windows of later days stay open.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens import config, schemas
from moodlens.functions import text as tx
from moodlens.operators.prepare import topic_condition
from moodlens.operators.util import materialize
from moodlens.plans import reports as rp
from moodlens.plans.setup import load_setup
from moodlens.sources import sinks, snapshots
from moodlens.streaming.store import read_store

DEFAULT_LATENESS_HOURS = 6

STATS_KEYS = ["slot", "kind", "as_of", "scope", "label"]
STATS = "slot string, kind string, as_of timestamp, scope string, label string, n_articles bigint, avg_tone double, n_domains bigint, top_domain string"

VOLUME = "hour timestamp, scope string, n_rows bigint, n_on_topic bigint, n_usable bigint"


def article_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Article files arriving in ``folder``, or only files that match ``file_glob`` or lie in the folder of that name."""
    reader = spark.readStream.schema(schemas.ARTICLES)
    if file_glob:
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_glob}")
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(place) and files.getFileStatus(place).isDirectory():
            folder = place.toString()  # a table of many files, perhaps partitioned
        else:
            reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def arrived(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """The files that article_stream would read, as a table."""
    reader = spark.read.schema(schemas.ARTICLES)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}" if file_glob else folder)


def work_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder for a stream's store and checkpoint, under the session's shared checkpoint folder.

    Falls back to the warehouse directory when no checkpoint folder is set.
    The source path and the package version are part of the name, so different
    inputs never share progress and a new version never resumes from state
    written by another.
    """
    from moodlens import __version__

    root = spark.sparkContext.getCheckpointDir() or sinks.default_store(spark, "moodlens")
    root = root.replace("file:", "")
    tag = hashlib.sha1(f"{os.path.abspath(source)}|{__version__}".encode()).hexdigest()[:12]
    return os.path.join(root, "streams", f"{name}_{tag}")


def _stats_stream(s, stream: DataFrame, slots: list[dict], lateness_hours: float, marks: str,
                  hours: int = config.WINDOW_HOURS, with_days: bool = False) -> DataFrame:
    """Statistics of each window once it has closed; with_days, also a row without a label for each day's first and last slot."""
    rows = rp.window_hits(s, stream, slots, hours).select(*STATS_KEYS, "tone", "domain")
    if with_days:
        ends = sorted(slots, key=lambda sl: int(sl["hour"]))
        day = F.to_date(tx.record_time()).cast("timestamp")
        named = [F.struct(F.lit(sl["slot"]).alias("slot"), F.lit(sl["kind"]).alias("kind"),
                          (day + F.make_dt_interval(F.lit(0), F.lit(int(sl["hour"])))).alias("as_of")) for sl in (ends[0], ends[-1])]
        seen = stream.select(F.explode(F.array(*named)).alias("_s")).select("_s.*").where("as_of is not null")
        rows = rows.unionByName(seen, allowMissingColumns=True)
    closing = s.spark.readStream.schema("slot string, as_of timestamp").parquet(marks)
    delay = int((lateness_hours + hours) * 3600)
    return (
        rows.unionByName(closing, allowMissingColumns=True)
        .withWatermark("as_of", f"{delay} seconds")
        .where(F.col("kind").isNotNull() | F.col("as_of").isNull())  # names as_of, so that marks pass the watermark first
        .groupBy(*STATS_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.avg("tone").alias("avg_tone"),
            F.size(F.collect_set("domain")).cast("long").alias("n_domains"),
            F.max("domain").alias("top_domain"),
        )
    )


def _mark(spark: SparkSession, marks: str, as_of) -> None:
    """Add a closing mark: the watermark moves as if a window of this report time had been seen."""
    spark.createDataFrame([(None, as_of)], "slot string, as_of timestamp").coalesce(1).write.mode("append").parquet(marks)


def _append_closed(spark: SparkSession, start, marks: str, articles: DataFrame, lateness_hours: float, close: bool,
                   hours: int = config.WINDOW_HOURS) -> None:
    """Run a stream of closed windows to the end of its input; with close, also close the windows of the days it spans.

    start: starts the query, with the same checkpoint each time.
    """
    if read_store(spark, marks, "as_of timestamp") is None:
        _mark(spark, marks, datetime(1970, 1, 1))  # a stream needs its folder
    start().awaitTermination()
    if close:
        last = articles.agg(F.max(tx.record_time())).first()[0]
        if last is not None:
            end = datetime(last.year, last.month, last.day) + timedelta(days=1)
            _mark(spark, marks, end + timedelta(hours=lateness_hours + hours))
            start().awaitTermination()


def _run(query_df: DataFrame, checkpoint: str, on_batch) -> None:
    q = (
        query_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def window_stats_stream(spark: SparkSession, base_dir: str, kind: str,
                        lateness_hours: float = DEFAULT_LATENESS_HOURS, work: str | None = None,
                        source: str | None = None, file_glob: str | None = "articles.parquet",
                        max_files_per_trigger: int | None = None, close: bool = True) -> DataFrame:
    """Append the statistics of each closed window of one report kind; returns all appended so far."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    s = load_setup(spark, base_dir)
    slots = [sl for sl in rp.schedule_rows(s) if sl["kind"] == kind]
    source = source or base_dir
    work = work or work_dir(spark, f"{kind}_stats", source)
    store, marks = os.path.join(work, "closed"), os.path.join(work, "marks")

    def start():
        stream = article_stream(spark, source, file_glob, max_files_per_trigger)
        return (
            _stats_stream(s, stream, slots, lateness_hours, marks).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start(store)
        )

    _append_closed(spark, start, marks, arrived(spark, source, file_glob), lateness_hours, close)
    return spark.read.schema(STATS).parquet(store)


def stream_keyword_stats(spark: SparkSession, base_dir: str, lateness_hours: float = DEFAULT_LATENESS_HOURS,
                         **kw) -> DataFrame:
    """Mean tone and hits per gauge slot time, scope and entry, appended once the window has closed."""
    st = window_stats_stream(spark, base_dir, "gauge", lateness_hours, **kw)
    return st.select("slot", "as_of", "scope", "label", F.col("avg_tone").alias("tone_avg"), "n_articles")


def stream_entity_stats(spark: SparkSession, base_dir: str, lateness_hours: float = DEFAULT_LATENESS_HOURS,
                        **kw) -> DataFrame:
    """Hits, mean tone and exact distinct domains per ranking slot time and company, appended once the window has closed."""
    st = window_stats_stream(spark, base_dir, "ranking", lateness_hours, **kw)
    return st.select("slot", "as_of", "scope", "label", "n_articles", "avg_tone", "n_domains", "top_domain")


def stream_hourly_volume(spark: SparkSession, base_dir: str, lateness_hours: float = DEFAULT_LATENESS_HOURS,
                         work: str | None = None, source: str | None = None,
                         file_glob: str | None = "articles.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly rows, on-topic rows and usable on-topic rows per scope, as records stream in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    s = load_setup(spark, base_dir)
    source = source or base_dir
    work = work or work_dir(spark, "hourly_volume", source)
    store = os.path.join(work, "store")
    stream = article_stream(spark, source, file_glob, max_files_per_trigger)
    rows = (
        stream.withColumn("record_time", tx.record_time())
        .withColumn("scope", tx.scope())
        .where(F.col("record_time").isNotNull() & F.col("scope").isNotNull())
        .withColumn("_on", topic_condition(s.topic))
        .withColumn("_ok", F.col("_on") & tx.tone_kept(tx.tone()))
    )
    agg = (
        rows.withWatermark("record_time", f"{int(lateness_hours * 3600)} seconds")
        .groupBy(F.window("record_time", "1 hour").alias("w"), "scope")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("_on").alias("n_on_topic"), F.count_if("_ok").alias("n_usable"))
        .select(F.col("w.start").alias("hour"), "scope", "n_rows", "n_on_topic", "n_usable")
    )

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        snapshots.merge(batch, store, ["hour", "scope"], F.to_date("hour"), VOLUME)

    _run(agg, os.path.join(work, "checkpoint"), on_batch)
    return snapshots.read(spark, store, VOLUME)


def stream_reports(spark: SparkSession, base_dir: str, lateness_hours: float = DEFAULT_LATENESS_HOURS,
                   work: str | None = None, source: str | None = None, file_glob: str | None = "articles.parquet",
                   max_files_per_trigger: int | None = None, close: bool = True) -> DataFrame:
    """Scheduled gauges and rankings, each appended once its window has closed; returns all reports so far.

    A micro-batch brings the complete statistics of the windows it closed, and with them every report time between the
    last one reported and the newest one closed: times without hits get their gauge and skip rows, too. The reports go to a
    partition of their own for each batch, so a batch that is repeated after a failure writes the same ones again.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    s = load_setup(spark, base_dir)
    slots = rp.schedule_rows(s)
    source = source or base_dir
    work = work or work_dir(spark, "reports", source)
    store, marks = os.path.join(work, "reports"), os.path.join(work, "marks")
    kept = T.StructType([*schemas.REPORTS.fields, T.StructField("batch", T.LongType())])

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        closed = materialize(batch)
        first, last = closed.agg(F.min("as_of"), F.max("as_of")).first()
        if last is None:
            return
        done = read_store(spark, store, kept)
        before = done and done.where(F.col("batch") < epoch_id).agg(F.max("as_of")).first()[0]
        due = (F.col("as_of") > before if before else F.col("as_of") >= first) & (F.col("as_of") <= last)
        gauge_grid, rank_grid = (grid.where(due) for grid in rp.slot_grid(s, slots, before or first, last))
        stats = closed.where("label is not null")
        reports = rp.gauge_records(stats, gauge_grid).unionByName(rp.ranking_records(stats, rank_grid))
        reports.withColumn("batch", F.lit(epoch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(store)

    def start():
        stream = article_stream(spark, source, file_glob, max_files_per_trigger)
        return (
            _stats_stream(s, stream, slots, lateness_hours, marks, with_days=True).writeStream.outputMode("append")
            .foreachBatch(on_batch).option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start()
        )

    _append_closed(spark, start, marks, arrived(spark, source, file_glob), lateness_hours, close)
    out = read_store(spark, store, kept)
    return out.select(*schemas.REPORT_COLUMNS) if out is not None else spark.createDataFrame([], schemas.REPORTS)


QUARANTINE = T.StructType(list(schemas.ARTICLES.fields) + [T.StructField("reason", T.StringType())])


def ingest_articles(spark: SparkSession, base_dir: str, table_dir: str | None = None, work: str | None = None,
                    source: str | None = None, file_glob: str | None = "articles.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Load newly delivered article files into a table partitioned by partition_date.

    Rows with a NULL partition_date or a record_id not starting with 14 digits
    go to a quarantine table with the reason. Two file sinks read the same
    source, each with its own checkpoint; the file source remembers which
    files it has processed and the file sink commits each batch once, so a
    restart neither loses nor repeats rows. Returns the stored table.
    """
    source = source or base_dir
    work = work or work_dir(spark, "ingest", source)
    table_dir = table_dir or os.path.join(work, "articles")
    stream = article_stream(spark, source, file_glob, max_files_per_trigger)
    bad_id = ~F.coalesce(F.col("record_id").rlike("^[0-9]{14}"), F.lit(False))
    reason = F.when(F.col("partition_date").isNull(), F.lit("partition_date is missing")).when(
        bad_id, F.lit("record_id does not start with 14 digits")
    )
    tagged = stream.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    q1 = (
        good.writeStream.format("parquet").partitionBy("partition_date")
        .option("checkpointLocation", os.path.join(work, "checkpoint_good"))
        .trigger(availableNow=True).start(table_dir)
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "checkpoint_bad"))
        .trigger(availableNow=True).start(os.path.join(work, "quarantine"))
    )
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.schema(schemas.ARTICLES).parquet(table_dir).select(*schemas.ARTICLE_COLUMNS)


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(os.path.join(work, "quarantine"))
