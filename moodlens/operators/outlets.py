"""The outlet country lookup: one row per domain, and volumes by country and domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_country(outlets: DataFrame) -> DataFrame:
    """One row per exact domain: its largest cnt, and the country of its highest-count row.

    Rows without a country do not decide the country; among equal counts the
    smaller code wins. NULL domains are dropped; repeated rows change nothing.
    """
    key = F.when(
        F.col("countrycode").isNotNull(),
        F.struct((-F.col("cnt")).alias("k"), F.col("countrycode").alias("c")),
    )
    return (
        outlets.where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.min(key).alias("_best"), F.max("cnt").alias("cnt"))
        .select("domain", F.col("_best.c").alias("countrycode"), "cnt")
    )
