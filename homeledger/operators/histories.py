"""Ordered histories per key, with those of hot keys split by time, and as-of joins over them.

An operator such as "the previous message of the same link" needs the rows of a key in order. A window
keyed by link alone would move a hot link's whole history (a tenth of the log or more) into one task.
So the few keys that hold more than a task's fair share are cut into ranges of time with about equally many
rows. Windows work inside (key, range), and what a range needs to know of the earlier ones (a last
row, a running count) comes from a summary with one row per range of a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from homeledger.session import cut_lineage

# Most ranges that one key is cut into.
MAX_RANGES = 256


def split_hot_keys(df: DataFrame, key: str, time: str, ranges: int | None = None) -> tuple[DataFrame, bool]:
    """``df`` with ``_range``, and whether any key is split; ``_range`` is -1 for keys that are not.

    A key is hot if it has more than one ``ranges``-th of all rows, by default the session's number of
    shuffle partitions; so there are fewer than ``ranges`` hot keys. It does not change any result.
    ``df`` is computed once, into the shared checkpoint folder.
    """
    df = cut_lineage(df)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = df.count() / ranges
    hot = cut_lineage(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > share))
    if hot.isEmpty():
        return df.withColumn("_range", F.lit(-1)), False
    pieces = min(ranges, MAX_RANGES)
    moment = F.unix_micros(F.col(time))
    quantiles = F.percentile_approx(moment, [i / pieces for i in range(1, pieces)] or [0.5], 10_000)
    # A key just over its share needs only a few of the borders.
    every = F.greatest(F.lit(1), F.floor(F.lit(pieces * share) / F.max("_n")).cast("int"))
    borders = (
        df.join(F.broadcast(hot), key)
        .groupBy(key)
        .agg(quantiles.alias("_borders"), every.alias("_every"))
        .select(key, F.filter("_borders", lambda _, i: i % F.col("_every") == 0).alias("_borders"))
    )
    below = F.size(F.filter("_borders", lambda border: border < moment))
    split = df.join(F.broadcast(cut_lineage(borders)), key, "left")
    return split.withColumn("_range", F.when(F.col("_borders").isNull(), -1).otherwise(below)).drop("_borders"), True


def in_order(key: str, order_fields: list[str]) -> WindowSpec:
    """The window over one range of one key."""
    return Window.partitionBy(key, "_range").orderBy(*[F.col(c).asc_nulls_first() for c in order_fields])


def from_earlier_ranges(
    rows: DataFrame, key: str, name: str, summary: Column, combine: Callable[[str], Column]
) -> DataFrame:
    """``rows`` with ``name``: ``combine`` of the ``summary`` of all earlier ranges of the key, null if there are none.

    The summary has one row per range of a hot key, so its size is bounded by the number of ranges.
    """
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = rows.where("_range >= 0").groupBy(key, "_range").agg(summary.alias("_summary"))
    carried = per_range.select(key, "_range", combine("_summary").over(earlier).alias(name))
    return rows.join(F.broadcast(carried), [key, "_range"], "left")


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, time: str, tie: list[str], ranges: int | None = None
) -> DataFrame:
    """Every row of ``left`` with ``match``: the latest row of ``right`` with its key and not after it.

    Both have the columns ``key`` and ``time``; ``tie`` orders rows of ``right`` with equal times. ``match`` is a
    struct of the columns of ``right``, null where there is no such row. Both sides are read in one
    ordered pass per key, so a key costs the sum of its rows on both sides, never their product.
    """
    ties = [f"_tie{i}" for i in range(len(tie))]
    events = left.select(key, time, F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left")).unionByName(
        right.select(
            key, time, F.lit(0).alias("_side"), *[F.col(c).alias(t) for c, t in zip(tie, ties)], F.struct(*right.columns).alias("match")
        ),
        allowMissingColumns=True,
    )
    rows, split = split_hot_keys(events, key, time, ranges)
    order = [time, "_side", *ties]
    so_far = in_order(key, order).rowsBetween(Window.unboundedPreceding, 0)
    found = F.last("match", ignorenulls=True).over(so_far)
    if split:
        newest = F.max_by("match", F.when(F.col("match").isNotNull(), F.struct(time, *ties)))
        rows = from_earlier_ranges(rows, key, "_earlier", newest, lambda c: F.last(c, ignorenulls=True))
        found = F.coalesce(found, F.col("_earlier"))
    return rows.withColumn("match", found).where("_side = 1").select("_left.*", "match")
