"""Readers for the article table and the small lookup tables, with declared schemas.

Tables are addressed by a folder holding ``<name>.parquet`` (a file or a
directory, such as one partitioned by ``partition_date``). Nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens import schemas
from moodlens.functions.text import window_bounds


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """All article rows, as delivered, with the declared schema."""
    return spark.read.schema(schemas.ARTICLES).parquet(path)


def partition_range(as_of, hours: int):
    """First and last partition dates a window touches: the dates of its two ends."""
    start, end = window_bounds(as_of, hours)
    return start.date(), end.date()


def scan_news(spark: SparkSession, path: str, as_of, hours: int = 24) -> DataFrame:
    """Article rows whose partition_date lies in the window's date range.

    Only the date predicate is applied, so it reaches the scan: partitions
    outside the range are pruned, and in a single file the row groups are
    skipped by their statistics. Record time is not looked at.
    """
    return prune_dates(read_articles(spark, path), as_of, hours)


def prune_dates(articles: DataFrame, as_of, hours: int = 24) -> DataFrame:
    d0, d1 = partition_range(as_of, hours)
    return articles.where(F.col("partition_date").between(F.lit(d0), F.lit(d1)))


class Tables:
    """Lazily read tables of one folder: ``Tables(spark, base).articles`` and so on."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)


def read_outlets(spark: SparkSession, path: str) -> DataFrame:
    """The outlet country lookup as delivered: CSV with a header, or Parquet; declared schema."""
    if path.lower().endswith(".csv"):
        return spark.read.schema(schemas.OUTLETS).option("header", True).csv(path)
    return spark.read.schema(schemas.OUTLETS).parquet(path)
