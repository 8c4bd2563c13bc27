"""Writers: the lookup table and the report store.

Every write replaces whole units (the table, or the partitions of a batch) so
that a rerun after a failure gives the same result instead of duplicates.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens import schemas
from moodlens.operators.util import materialize
from moodlens.sources import snapshots


def default_store(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` under the session's warehouse directory."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), name)


def write_lookup(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Replace the contents of ``namespace.table`` with ``df`` in one write, creating the namespace.

    An existing table is overwritten, never appended to. With ``path`` the
    table's files live there, which lets a new session replace a table whose
    folder an earlier session left behind.
    """
    spark = df.sparkSession
    if "." in table:
        namespace = table.split(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def _report_frame(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    cols = [(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in schemas.REPORT_FIELDS]
    if "text" in present:
        cols.append(F.col("text").cast("string").alias("text"))
    else:
        cols.append(F.lit(None).cast("string").alias("text"))
    return df.select(*cols)


def write_reports(df: DataFrame, path: str, tag_format: str = "yyyyMMdd_HHmm") -> None:
    """Write report records as JSON partitioned by kind and time tag.

    A batch replaces exactly the (kind, tag) partitions it contains and leaves all others, so a repeat changes nothing.
    NULL fields are written as null, not left out.
    """
    _write_partitions(_report_frame(df).withColumn("tag", F.date_format("as_of", tag_format)), path, "kind", "tag")


def _write_partitions(df: DataFrame, path: str, *by: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
    writer.partitionBy(*by).json(path)


def merge_reports(df: DataFrame, path: str) -> None:
    """Write one run's report records and post texts, keeping those of other runs for the same time.

    Stored records of the batch's report times go where kind, scope and direction are those of a new record. A ranking
    also replaces its own post text; if it was skipped this time, the old text is withdrawn (written as null).
    """
    spark = df.sparkSession
    out = materialize(_report_frame(df).withColumn("tag", F.date_format("as_of", "yyyyMMdd_HHmm")))
    stored = _stored_reports(spark, path)
    if stored is not None:
        keys = ["kind", "tag", "as_of", "scope", "direction"]
        replaced = out.select(*keys)
        texts = replaced.where("kind = 'ranking'").withColumn("kind", F.lit("digest"))
        replaced = replaced.unionByName(texts).distinct().toDF(*[f"_{k}" for k in keys])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        near = stored.join(replaced.select("_kind", "_tag"), (F.col("kind") == F.col("_kind")) & (F.col("tag") == F.col("_tag")), "left_semi")
        kept = near.join(replaced, same, "left_anti")
        fresh = out.where("kind = 'digest'").select(*keys).distinct().toDF(*[f"_{k}" for k in keys])
        withdrawn = near.where("kind = 'digest'").join(replaced, same, "left_semi").join(fresh, same, "left_anti")
        out = materialize(out.unionByName(kept).unionByName(withdrawn.withColumn("text", F.lit(None).cast("string"))))
    _write_partitions(out, path, "kind", "tag")


def _stored_reports(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_reports(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


REPORT_JSON_SCHEMA = (
    ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.REPORT_FIELDS if n != "kind")
    + ", text string, kind string, tag string"
)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Everything in a report folder, with the declared schema; withdrawn post texts are left out."""
    df = spark.read.schema(REPORT_JSON_SCHEMA).json(path).where("kind <> 'digest' or text is not null")
    return df.select("kind", "tag", *[n for n in schemas.REPORT_COLUMNS if n != "kind"], "text")


def write_archive(documents: DataFrame, path: str) -> None:
    """Write one JSON document per row, each in a folder of its own by kind, scope, direction and minute.

    Saving a document replaces only that document. NULL fields are written as null.
    """
    named = documents.withColumns({
        "document": F.concat_ws("_", "kind", "scope", "direction"), "minute": F.date_format("as_of", "yyyyMMdd_HHmm")})
    _write_partitions(named.repartition("document", "minute"), path, "document", "minute")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All documents of an archive, one row each."""
    return spark.read.schema(schemas.DOCUMENTS).json(path).drop("document", "minute")


def upsert_reports(batch: DataFrame, store: str) -> DataFrame:
    """Merge a batch into a report store, replacing each (slot, as_of) group as a whole.

    The store is kept by day; only the batch's days are read and written. They change all at once: a failed merge leaves
    the store unchanged, and repeating a merge changes nothing.
    """
    snapshots.merge(batch.select(*schemas.REPORT_COLUMNS), store, ["slot", "as_of"], F.to_date("as_of"), schemas.REPORTS)
    return snapshots.read(batch.sparkSession, store, schemas.REPORTS)
