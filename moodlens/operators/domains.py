"""Registered domain of a url: its longest public suffix plus one label.

There is no built-in for this. The host's trailing labels are looked up in the
suffix table with one broadcast hash join per suffix length (a suffix table has
a handful of lengths), so the article side is never shuffled. The longest
matching suffix wins; a host that is nothing but a suffix has no registered
domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as tx


class SuffixLookup:
    """The suffix table split by label count, one side of a join each; Spark chooses the join by their size.

    Built once (one small aggregate over the suffix table) and reused by every
    join, so matching plans are not re-planned around suffix bookkeeping.
    """

    def __init__(self, suffixes: DataFrame):
        sfx = suffixes.select(F.col("suffix")).where(F.col("suffix").isNotNull()).distinct()
        sfx = sfx.withColumn("_k", F.size(F.split("suffix", r"\.", -1)))
        lengths = sorted(r["_k"] for r in sfx.select("_k").distinct().collect())
        self.sides = [(k, sfx.where(F.col("_k") == k).select(F.col("suffix").alias(f"_s{k}"))) for k in lengths]


def with_registered_domain(
    df: DataFrame,
    suffixes: DataFrame | SuffixLookup,
    url: str = "url",
    out: str = "domain",
    keep_host: bool = False,
) -> DataFrame:
    lookup = suffixes if isinstance(suffixes, SuffixLookup) else SuffixLookup(suffixes)
    staged = df.withColumn("_host", tx.host(url)).withColumn("_labels", F.split("_host", r"\.", -1))
    n = F.size("_labels")
    for k, side in lookup.sides:
        cand = F.when(n >= k, F.array_join(F.slice("_labels", -k, k), "."))
        staged = staged.withColumn(f"_c{k}", cand).join(side, F.col(f"_c{k}") == F.col(f"_s{k}"), "left")
    found = [F.when(F.col(f"_s{k}").isNotNull(), F.lit(k)) for k, _ in lookup.sides]
    best = F.greatest(*found) if len(found) > 1 else (found[0] if found else F.lit(None).cast("int"))
    domain = F.when(n > best, F.array_join(F.slice("_labels", -(best + 1), best + 1), "."))
    drop = ["_labels"] + [f"_c{k}" for k, _ in lookup.sides] + [f"_s{k}" for k, _ in lookup.sides]
    if not keep_host:
        drop.append("_host")
    return staged.withColumn(out, domain.cast("string")).drop(*drop)


def registered_domain(articles: DataFrame, suffixes: DataFrame) -> DataFrame:
    return with_registered_domain(articles.select("record_id", "url"), suffixes)
