"""Compare the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """Split groups of over `limit` rows so that every pair of members still meets in some tile.

    A large group is dealt into parts of about `limit` rows by the hash of `member`, and each pair of parts makes
    one tile of about twice `limit` rows; small groups are one tile. Keys must not be null. Adds `tile`, `part` and
    `home`: two members of one part meet in several tiles, but only one of these is home to both.
    """
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
    large = large.select(*[F.col(k).alias(f"_{k}") for k in keys], F.ceil(F.col("n") / limit).cast("int").alias("parts"))
    match = F.lit(True)
    for k in keys:
        match = match & (F.col(k) == F.col(f"_{k}"))
    part = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: q != part)
    pairs = F.transform(others, lambda q: F.least(part, q).cast("long") * F.col("parts") + F.greatest(part, q))
    tile = F.posexplode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs))
    return rows.join(large, match, "left").select(
        *rows.columns, F.coalesce(part, F.lit(0)).alias("part"), tile.alias("other", "tile")
    ).withColumn("home", F.col("other") == 0).drop("other")


def dealt(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a group one after the other in the same partition."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)
