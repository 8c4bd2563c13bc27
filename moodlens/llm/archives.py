"""Fixity of archives: find damaged records of a replica by comparing hash trees from the top down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.columns import Own
from moodlens.operators.util import materialize

FAN_OUT = 16
#: Bytes of an archive file whose records form one leaf range.
RANGE_BYTES = 1 << 18


def hashed(records: DataFrame, file: str, offset: str, record: str) -> DataFrame:
    """(file, offset, length, hash) of each record; records that share file and offset are hashed together."""
    own = Own(records)
    rows = own.df.select(
        F.coalesce(own[file].cast("string"), F.lit("")).alias("file"), F.coalesce(own[offset].cast("long"), F.lit(-1)).alias("offset"),
        F.coalesce(own[record].cast("binary"), F.lit(b"")).alias("record"),
    ).select("file", "offset", F.length("record").cast("long").alias("length"), F.sha2("record", 256).alias("hash"))
    return rows.groupBy("file", "offset").agg(
        F.max("length").alias("length"), F.array_join(F.sort_array(F.collect_list("hash")), "").alias("hash")
    )


def parents(nodes: DataFrame, span: int) -> DataFrame:
    """The next level of the tree: one node per range of `span` below, whose hash covers theirs in order."""
    children = F.sort_array(F.collect_list(F.struct("at", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["hash"])), ",")
    return nodes.groupBy("file", F.floor(F.col("at") / span).alias("up")).agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("up", "at")


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes (file, at) that only one side has or whose hashes differ."""
    a = left.select("file", "at", F.col("hash").alias("a"))
    b = right.select("file", "at", F.col("hash").alias("b"))
    return a.join(b, ["file", "at"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "at")


def audit(primary: DataFrame, replica: DataFrame, file: str = "file", offset: str = "offset", record: str = "record") -> DataFrame:
    """Records in which a replica of archive files differs from the primary copy.

    Returns (file, offset, length, problem): problem is changed, missing or extra, length that of the primary's record,
    or of the extra one. Both tables hold one row per record: the file, the offset in it and the record's bytes.
    A null file counts as "", a null offset as -1 and a null record as empty; repeated rows are part of the content.

    Each side's records are hashed once into a tree: records by ranges of offsets, ranges by sixteens, up to one root per file.
    Roots are compared first, and only below differing nodes is the next level read. A node covers at most sixteen
    below it, and a leaf only what begins in its range, so no group grows with a file.
    """
    sides = [materialize(hashed(side, file, offset, record)) for side in (primary, replica)]
    top = sides[0].unionByName(sides[1]).agg(F.max("offset")).first()[0] or 0
    trees = []
    for side in sides:
        levels = [materialize(parents(side.withColumn("at", F.col("offset")), RANGE_BYTES))]
        ranges = top // RANGE_BYTES
        while ranges > 0:
            levels.append(materialize(parents(levels[-1], FAN_OUT)))
            ranges //= FAN_OUT
        trees.append(levels)
    suspect = None
    for ours, theirs in zip(*(reversed(levels) for levels in trees)):
        if suspect is not None:
            ours, theirs = below(ours, suspect, FAN_OUT), below(theirs, suspect, FAN_OUT)
        suspect = materialize(differing(ours, theirs))
    a, b = (below(side.withColumn("at", F.col("offset")), suspect, RANGE_BYTES) for side in sides)
    a = a.select("file", "offset", F.col("length").alias("a_length"), F.col("hash").alias("a"))
    b = b.select("file", "offset", F.col("length").alias("b_length"), F.col("hash").alias("b"))
    return a.join(b, ["file", "offset"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(
        "file", "offset", F.coalesce("a_length", "b_length").alias("length"), problem(F.col("a"), F.col("b")).alias("problem")
    )


def below(nodes: DataFrame, suspect: DataFrame, span: int) -> DataFrame:
    """Nodes whose parent is suspect."""
    up = suspect.select(F.col("file").alias("_file"), F.col("at").alias("_up"))
    return nodes.join(up, (F.col("file") == F.col("_file")) & (F.floor(F.col("at") / span) == F.col("_up")), "left_semi")


def problem(a: Column, b: Column) -> Column:
    return F.when(b.isNull(), "missing").when(a.isNull(), "extra").otherwise("changed")
