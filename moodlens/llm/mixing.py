"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.columns import Own
from moodlens.llm.words import word_count
from moodlens.operators.util import materialize


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = (3, 1, 2)) -> DataFrame:
    """The size each source should reach in the mix.

    sizes: (source, source_size). Sources in code-point order, null last, take the weights in turn and share
    `share` times all sizes. No target exceeds `most` times its source; what is cut off goes to the others by
    weight. Adds weight and target (0 for a source without words).

    A source is capped exactly when its cap per weight lies below the common level, so with sources sorted by
    cap per weight the capped ones come first, and running sums give the level for every possible cut.
    There is one row per source here, so the windows without a key hold a list of sources, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    by_cap = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    levels = weighted.withColumn("_cap", F.col("source_size") * F.lit(float(most))).withColumn(
        "_level",
        (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    )
    # Levels rise up to the first source whose cap is not below its own level, and fall from there.
    level = F.max(F.when(F.col("_cap") / F.col("weight") >= F.col("_level"), F.col("_level")))
    return levels.withColumn("_cut", level.over(everything)).select(
        "source", "source_size", "weight",
        F.least("_cap", F.coalesce(F.col("_cut") * F.col("weight"), F.col("_cap"))).alias("target"),
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", order: tuple = ("doc_id",), share: float = 1.5,
        most: float = 2.0, weights: tuple = (3, 1, 2), seed: int = 0) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target size.

    Returns the rows of docs with a struct `mix` (size, source_size, target, copies). Sizes are words. Systematic
    sampling: every document of a source is expected target / source_size times; the running sum of these
    expectations, shifted by one random offset per source, yields one copy for each whole number it crosses. A
    document is therefore taken floor or ceil of its expectation, never more than `most` (rounded up) times.
    Documents are laid out by size, so that small and large ones are taken evenly.

    A source's running sum is split over about sqrt(n) blocks of sqrt(n) documents: rows are counted per block, the
    blocks' starts are summed up, and each block counts on from its start. One huge source is thus spread over many
    tasks. Null text or text without words has size 0 and is taken like any other document; null is a source of its
    own. Repeated rows are separate documents. An empty table gives an empty result. Reruns give equal results.
    """
    own = Own(docs)
    name, size = own[source], word_count(own[text])
    tie = F.xxhash64(*[own[c] for c in order], own[text])
    listed = materialize(own.df.select(name.alias("name"), size.alias("size"), tie.alias("tie")))
    totals = materialize(listed.groupBy("name").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")))
    targets = source_targets(totals.select(F.col("name").alias("source"), "source_size"), share, most, weights)
    plan = materialize(
        targets.join(totals.select("name", "n"), F.col("source").eqNullSafe(F.col("name"))).select(
            "source", "source_size", "target", F.ceil(F.sqrt("n")).alias("blocks"),
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        )
    )
    block = F.pmod("tie", "blocks").alias("block")
    counts = listed.join(plan, F.col("name").eqNullSafe(F.col("source"))).groupBy("name", block).agg(
        F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("name").alias("of"), F.col("block").alias("at"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "block").orderBy("size", "tie")
    ranked = (
        own.df.withColumns({"size": size, "tie": tie})
        .join(plan, name.eqNullSafe(F.col("source"))).withColumn("block", block)
        .withColumn("rank", F.row_number().over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        .withColumn("rank", F.col("start") + F.col("rank"))
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def crossed(rank: Column) -> Column:
        return F.floor(rank * F.col("rate") + offset)

    copies = crossed(F.col("rank")) - crossed(F.col("rank") - 1)
    return ranked.select(*own.back("mix"), F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix"))


def emit(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, without the mix column."""
    own = Own(mixed)
    copies = own["mix"]["copies"].cast("int")
    return own.df.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(*own.back("mix"))
