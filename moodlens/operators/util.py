"""Small plan helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Round to 2 decimals, half to even on the scaled binary value; no negative zero."""
    return F.rint(c * 100) / 100 + F.lit(0.0)


def literal_rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A tiny DataFrame of fixed rows (such as the two scopes)."""
    return spark.createDataFrame(rows, schema)


def scopes_frame(spark) -> DataFrame:
    from moodlens import config

    return literal_rows(spark, [(s,) for s in config.SCOPES], "scope string")


def pairs_frame(spark) -> DataFrame:
    from moodlens import config

    return literal_rows(spark, [(s, d) for s in config.SCOPES for d in config.DIRECTIONS], "scope string, direction string")


def materialize(df: DataFrame) -> DataFrame:
    """Cut a result's lineage, so that later branches read it once and survive lost executors.

    It goes to the session's checkpoint folder (spark.checkpoint.dir, shared by all executors); a session
    without one gets a folder in its warehouse.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return df.checkpoint(eager=True)


@contextmanager
def freeing(spark: SparkSession) -> Iterator[None]:
    """Frames made and run in here free the disk of their shuffles when they end; else Spark keeps it until the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def settled(df: DataFrame) -> DataFrame:
    """materialize() that frees the disk of the shuffles behind the result."""
    with freeing(df.sparkSession):
        return materialize(df.select("*"))


@contextmanager
def stored(parts: Iterable[DataFrame]) -> Iterator[DataFrame]:
    """The rows of all parts, made one part after the other and kept in a table of the session's warehouse while in here."""
    name = f"stored_{uuid.uuid4().hex}"
    try:
        for part in parts:
            spark = part.sparkSession
            with freeing(spark):
                part.select("*").write.mode("append").saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name} PURGE")
