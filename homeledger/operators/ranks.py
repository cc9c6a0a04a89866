"""Exact values at given ranks of large groups, such as medians, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.session import cut_lineage

_DIGIT_BITS = 15
_DIGITS = 4


def values_at_ranks(rows: DataFrame, group: str, value: str, ranks: dict[str, Column]) -> DataFrame:
    """One row per ``group``: group, n (its rows) and for each name in ``ranks`` the value at that rank.

    ``value`` holds whole numbers from 0 to below 2**60. A rank is an expression over ``n`` and counts from 0 in
    ascending order; one outside the group gives NULL. Each pass counts the rows by the next 15 bits of their
    value and keeps only those that can still hold a wanted one, so no task ever sees over 2**15 counts of a group. To
    let NULL be a group, make ``group`` a struct.
    """
    rows = cut_lineage(rows.select(F.col(group).alias("g"), F.col(value).cast("long").alias("v")))
    sizes = cut_lineage(rows.groupBy("g").agg(F.count(F.lit(1)).alias("n")))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rest")) for name, rank in ranks.items()])
    wanted = sizes.select("g", F.inline(wanted)).where("rest >= 0").withColumn("head", F.lit(0).cast("long"))
    for digit in reversed(range(_DIGITS)):
        shift = digit * _DIGIT_BITS
        heads = wanted.select("g", "head").distinct()
        head = F.shiftright("v", shift + _DIGIT_BITS)
        counts = (
            rows.withColumn("head", head).join(heads, ["g", "head"], "left_semi")
            .groupBy("g", "head", F.shiftright("v", shift).alias("next")).agg(F.count(F.lit(1)).alias("c"))
        )
        up_to = F.sum("c").over(Window.partitionBy("g", "head").orderBy("next"))
        counts = counts.withColumn("up_to", up_to)
        found = wanted.join(counts, ["g", "head"]).where((F.col("rest") < F.col("up_to")) & (F.col("rest") >= F.col("up_to") - F.col("c")))
        wanted = cut_lineage(found.select("g", "name", (F.col("rest") - F.col("up_to") + F.col("c")).alias("rest"), F.col("next").alias("head")))
    values = wanted.groupBy("g").agg(*[F.max(F.when(F.col("name") == name, F.col("head"))).alias(name) for name in ranks])
    return sizes.join(values, "g", "left").withColumnRenamed("g", group)
