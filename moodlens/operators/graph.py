"""Co-mentions: pairs of entries hit by the same article, and groups linked by them.

Pairs are formed inside one article's own list of hit labels, which is bounded
by the dictionary size, never across the articles of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.operators.util import materialize


def label_pairs(labels: Column) -> Column:
    """All unordered pairs (a < b by code point) of the distinct labels in an array."""
    arr = F.array_sort(F.array_distinct(F.array_compact(labels)))
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.size(arr)), lambda y: F.struct(x.alias("label_a"), y.alias("label_b"))
            ),
        )
    )


def pair_stats(rows: DataFrame, labels: str = "labels", tone: str = "tone", by=("scope",),
               n_name: str = "n_rows", tone_name: str = "avg_tone") -> DataFrame:
    """Per (keys, pair): rows hitting both and their mean tone."""
    exploded = rows.select(*by, tone, F.explode(label_pairs(F.col(labels))).alias("_p"))
    return exploded.groupBy(*by, F.col("_p.label_a").alias("label_a"), F.col("_p.label_b").alias("label_b")).agg(
        F.count(F.lit(1)).alias(n_name), F.avg(tone).alias(tone_name)
    )


def components(edges: DataFrame) -> DataFrame:
    """Component (smallest node) of every node of an undirected edge list (a, b); loops and nulls are ignored.

    Alternating large-star and small-star passes: each node hands its smallest neighbour to its larger, then to
    its smaller neighbours, until the edges form one star per component. Passes grow with the logarithm of a
    component's size, not with its diameter, and the loop runs until nothing changes.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        edges = materialize(_star(_star(edges, larger=True), larger=False))
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == seen:
            break
        seen = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (node, smallest neighbour), handed to each node's larger or smaller neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    low = both.groupBy("a").agg(F.min("b").alias("_low")).select(F.col("a").alias("_a"), F.least("a", "_low").alias("_low"))
    linked = both.where("b > a") if larger else both
    handed = linked.join(low, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    if not larger:
        handed = handed.unionByName(low.select(F.col("_a").alias("a"), F.col("_low").alias("b")))
    return handed.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component (smallest label) and size for every node of an undirected edge list (a, b)."""
    comp = materialize(components(edges))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("label"), "component", "size")
