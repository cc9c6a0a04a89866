"""Approximate reports for very long logs: distinct counts, quantiles and heavy hitters.

All three are built-in aggregates that are merged from partial results in bounded memory:
HyperLogLog++, quantile summaries and frequent-item sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.text import price_value, utc_day


def approx_distinct_links_per_day(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct links per UTC day (relative standard deviation ``rsd``)."""
    return accepted.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("link", rsd).cast("double").alias("approx_links")
    )


def approx_price_quantiles_by_bedrooms(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile price per bedrooms text, rank error at most n / accuracy."""
    priced = latest.select("bedrooms", price_value(F.col("price")).alias("pv")).where(F.col("pv").isNotNull())
    return priced.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile_approx("pv", [0.5, 0.9], accuracy).alias("_q"),
    ).select("bedrooms", "priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_links(accepted: DataFrame, share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Links with an estimated count of at least ``share`` of all rows, in one bounded pass.

    With ``tracked`` links in memory every estimate is within 0.05% of all rows, so the default
    ``share`` reports every link above 1% of them and none below 0.5%. There can be no more than
    ``1 / share`` such links, so that many are asked for.
    """
    top = F.expr(f"approx_top_k(link, {int(1 / share) + 1}, {tracked})")
    found = accepted.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.lit(share) * F.col("total"))
        .select(F.col("item").alias("link"), F.col("count").alias("approx_messages"))
    )
