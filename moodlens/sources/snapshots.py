"""Tables that change as a whole or not at all.

Every change writes the partitions it replaces to a folder of their own, and then one small numbered file that names all current
partitions, old and new. Readers follow the file with the highest number, so a change that is stopped at any point
leaves the table as it was. Folders of earlier snapshots stay until someone removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.util import materialize


@dataclass
class Snapshot:
    """What a table consists of: the folder of each partition, and facts that its writer keeps with it."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    about: dict = field(default_factory=dict)


def _names(spark: SparkSession, folder: str) -> list[str]:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []


def latest(spark: SparkSession, path: str) -> Snapshot:
    """The current snapshot; number 0 for a table that doesn't exist yet."""
    numbers = [int(n[:-5]) for n in _names(spark, f"{path}/snapshots") if n.endswith(".json") and n[:-5].isdigit()]
    if not numbers:
        return Snapshot()
    return Snapshot(max(numbers), **json.loads(spark.read.text(f"{path}/snapshots/{max(numbers)}.json", wholetext=True).first()[0]))


def read(spark: SparkSession, path: str, schema, only: set[str] | None = None) -> DataFrame:
    """The current rows, or those of some partitions; a table that doesn't exist yet has none."""
    folders = [f"{path}/{folder}" for part, folder in latest(spark, path).parts.items() if only is None or part in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _publish(spark: SparkSession, path: str, snapshot: Snapshot) -> None:
    """Write the list under a passing name and rename it, so that nobody reads half a list."""
    place = spark._jvm.org.apache.hadoop.fs.Path
    passing, final = place(f"{path}/snapshots/{uuid.uuid4().hex}.new"), place(f"{path}/snapshots/{snapshot.number}.json")
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(passing)
    out.write(json.dumps({"parts": snapshot.parts, "about": snapshot.about}).encode())
    out.close()
    if files.exists(final) or not files.rename(passing, final):
        raise RuntimeError(f"{path} was changed by another run at the same time: run this one again")


def replace(df: DataFrame, path: str, by: Column, emptied: set[str] = frozenset(), about: dict | None = None) -> None:
    """Replace the partitions that df has rows for, remove those in `emptied`, and keep all others."""
    spark, now, folder = df.sparkSession, latest(df.sparkSession, path), f"data/{uuid.uuid4().hex}"
    df.withColumn("part", by.cast("string")).repartition("part").write.partitionBy("part").parquet(f"{path}/{folder}")
    fresh = {n.removeprefix("part="): f"{folder}/{n}" for n in _names(spark, f"{path}/{folder}") if n.startswith("part=")}
    parts = {k: v for k, v in now.parts.items() if k not in emptied} | fresh
    _publish(spark, path, Snapshot(now.number + 1, parts, now.about if about is None else about))


def merge(batch: DataFrame, path: str, keys: list[str], by: Column, schema) -> None:
    """Replace the stored rows that share their keys with a row of the batch; reads and writes only its partitions."""
    batch = materialize(batch)
    touched = {str(r[0]) for r in batch.select(by.cast("string")).distinct().collect()}
    stored = read(batch.sparkSession, path, schema, touched)
    kept = stored.join(batch.select(*keys).distinct(), keys, "left_anti")
    replace(kept.select(*batch.columns).unionByName(batch), path, by)
