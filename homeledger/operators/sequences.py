"""Operators over each listing's ordered message history: price changes, field changes, drops,
versions, and late messages within a log partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.text import price_value, utc_day
from homeledger.operators.histories import from_earlier_ranges, in_order, split_hot_keys
from homeledger.operators.messages import (
    ORDER_FIELDS,
    RECORD_FIELDS,
    accepted_messages,
    decode_messages,
    latest_per_link,
)
from homeledger.schemas import STORED_FIELDS
from homeledger.session import cut_lineage


def with_previous(
    df: DataFrame,
    key: str,
    values: list[str],
    order_fields: list[str] = ORDER_FIELDS,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``has_prev`` and ``prev_<v>`` for each value: the same key's previous row in order.

    The first of ``order_fields`` is a timestamp. ``ranges`` says how finely hot keys are split; it does
    not change the result.
    """
    rows, split = split_hot_keys(df, key, order_fields[0], ranges)
    rows = rows.withColumn("_vals", F.struct(*values))
    prev = F.lag("_vals").over(in_order(key, order_fields))
    if split:
        rows = from_earlier_ranges(rows, key, "_last", F.max_by("_vals", F.struct(*order_fields)), F.last)
        prev = F.coalesce(prev, F.col("_last"))
    return rows.withColumn("_prev", prev).select(
        *df.columns,
        F.col("_prev").isNotNull().alias("has_prev"),
        *[F.col("_prev")[v].alias(f"prev_{v}") for v in values],
    )


def price_history(accepted: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per message whose cleaned price differs from the link's previous message.

    A link's first message is always included. NULL equals NULL and differs from any text.
    Messages repeated whole in the log are identical, so a repeat never shows as a change.
    """
    hist = with_previous(
        accepted.select("link", "partition", "offset", "timestamp", "price"),
        "link",
        ["price"],
        ranges=ranges,
    )
    changed = ~F.col("has_prev") | ~F.col("price").eqNullSafe(F.col("prev_price"))
    return hist.where(changed).select(
        "link", "partition", "offset", "timestamp", "price",
        F.col("prev_price").alias("previous_price"),
        price_value(F.col("price")).alias("price_value"),
        "has_prev",
    )


def price_history_per_link(log: DataFrame, ranges: int | None = None) -> DataFrame:
    return price_history(accepted_messages(log), ranges).drop("has_prev")


def daily_price_changes(log: DataFrame, ranges: int | None = None) -> DataFrame:
    """Price changes per UTC day (a link's first message is not a change), drops and rises."""
    changes = price_history(accepted_messages(log), ranges).where("has_prev")
    cur, prev = F.col("price_value"), price_value(F.col("previous_price"))
    return changes.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(cur < prev, True)).alias("drops"),
        F.count(F.when(cur > prev, True)).alias("rises"),
    )


def listing_change_events(log: DataFrame, ranges: int | None = None) -> DataFrame:
    """Messages that change at least one stored field against the link's previous message.

    ``changed_fields`` names the differing fields in stored column order; lists compare element
    by element and NULL equals NULL.
    """
    hist = with_previous(
        accepted_messages(log),
        "link",
        STORED_FIELDS,
        ranges=ranges,
    )
    diffs = F.array(
        *[F.when(~F.col(f).eqNullSafe(F.col(f"prev_{f}")), F.lit(f)) for f in STORED_FIELDS]
    )
    changed = F.filter(diffs, lambda x: x.isNotNull())
    return (
        hist.where("has_prev")
        .select("link", "partition", "offset", "timestamp", changed.alias("changed_fields"))
        .where(F.size("changed_fields") > 0)
    )


def listing_versions(accepted: DataFrame, ranges: int | None = None) -> DataFrame:
    """The versions of every listing: runs of messages with equal records, numbered per link.

    One row per version: link, version, the record's fields, messages (their number; rows repeated whole in
    the log count once), valid_from (time of its first message) and valid_to (valid_from of the next version, NULL
    for the last). NULL equals NULL; a record that returns after a change is a new version.

    A message that opens a version also closes the one before it, so both ends of a version meet in
    one aggregation and no task needs a link's whole list of versions.
    """
    record = F.struct(*RECORD_FIELDS).alias("record")
    rows, split = split_hot_keys(accepted.select("link", *ORDER_FIELDS, record), "link", "timestamp", ranges)
    in_range = in_order("link", ORDER_FIELDS)
    message = F.struct(*ORDER_FIELDS, "record")
    rows = rows.withColumn("prev", F.lag(message).over(in_range)).where(~F.col("prev").eqNullSafe(message))
    last = F.col("prev.record")
    if split:
        rows = from_earlier_ranges(rows, "link", "last_record", F.max_by("record", F.struct(*ORDER_FIELDS)), F.last)
        last = F.coalesce(last, F.col("last_record"))
    rows = rows.withColumn("opens", (~last.eqNullSafe(F.col("record"))).cast("long")).drop("prev", "last_record")
    version = F.sum("opens").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    if split:
        rows = from_earlier_ranges(rows, "link", "earlier", F.sum("opens"), F.sum)
        version = version + F.coalesce("earlier", F.lit(0))
    rows = rows.withColumn("version", version)
    opens = F.col("opens") == 1

    def part(version: Column, messages: int, first: Column, valid_to: Column) -> Column:
        return F.struct(version.alias("version"), F.lit(messages).alias("messages"), first.alias("first"), valid_to.alias("valid_to"))

    first, no_time = F.struct("timestamp", "record"), F.lit(None).cast("timestamp")
    closes = F.when(opens & (F.col("version") > 1), part(F.col("version") - 1, 0, F.when(F.lit(False), first), F.col("timestamp")))
    parts = F.array(part(F.col("version"), 1, F.when(opens, first), no_time), closes)
    return (
        rows.select("link", F.explode(parts).alias("p"))
        .where("p IS NOT NULL")
        .groupBy("link", F.col("p.version").cast("int").alias("version"))
        .agg(F.first("p.first", ignorenulls=True).alias("first"), F.sum("p.messages").alias("messages"), F.max("p.valid_to").alias("valid_to"))
        .select("link", "version", "first.record.*", "messages", F.col("first.timestamp").alias("valid_from"), "valid_to")
    )


def first_price_cuts(accepted: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per link whose price ever fell, its first cut as struct ``c`` (time, price before, after).

    A cut is a message with a known price below the link's last earlier known price. Only the
    price history's change rows are compared: a dropped row repeats its predecessor's price, so
    it is never a cut and never hides one. The lag between known prices is split like the
    other sequence operators, and the first cut is a partial aggregate per link.
    """
    known = price_history(accepted, ranges).where(F.col("price_value").isNotNull())
    hist = with_previous(
        known.select("link", *ORDER_FIELDS, "price_value"),
        "link",
        ["price_value"],
        ranges=ranges,
    )
    cut = F.struct(
        F.col("timestamp").alias("first_cut_at"),
        F.col("prev_price_value").alias("price_before"),
        F.col("price_value").alias("price_after"),
    )
    return (
        hist.where(F.col("has_prev") & (F.col("price_value") < F.col("prev_price_value")))
        .groupBy("link")
        .agg(F.min_by(cut, F.struct(*[F.col(c) for c in ORDER_FIELDS])).alias("c"))
    )


def days_to_first_price_cut(log: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per link whose price ever fell: days from its first accepted message to its first cut.

    First sight, like the first cut, is a partial aggregate per link.
    """
    accepted = cut_lineage(accepted_messages(log).select("link", *ORDER_FIELDS, "price"))
    cuts = first_price_cuts(accepted, ranges)
    first = accepted.groupBy("link").agg(F.min("timestamp").alias("first_seen"))
    span = F.unix_micros(F.col("c.first_cut_at")) - F.unix_micros(F.col("first_seen"))
    return cuts.join(first, "link").select(
        "link", "first_seen", "c.first_cut_at", "c.price_before", "c.price_after",
        (span / F.lit(86_400e6)).alias("days_to_first_cut"),
    )


def price_drop_alerts(log: DataFrame) -> DataFrame:
    """Current listings whose latest price is below the last earlier known price.

    The last earlier known price is the second-latest message with a price, since a latest
    message with a price is itself the latest message with a price. Both steps cut each link to
    at most two ranks before the shuffle.
    """
    accepted = cut_lineage(accepted_messages(log)).withColumn("price_value", price_value(F.col("price")))
    current = latest_per_link(accepted.drop("price_value")).select(
        "link", price_value(F.col("price")).alias("price_value")
    ).where(F.col("price_value").isNotNull())
    w = Window.partitionBy("link").orderBy(*[F.col(c).desc() for c in ORDER_FIELDS])
    # dense_rank: a message repeated whole in the log holds one rank, not two.
    second = (
        accepted.where(F.col("price_value").isNotNull())
        .select("link", "price_value", *ORDER_FIELDS)
        .withColumn("_rank", F.dense_rank().over(w))
        .where("_rank = 2")
        .groupBy("link")
        .agg(F.max("price_value").alias("previous_price_value"))
    )
    return (
        current.join(second, "link")
        .where(F.col("price_value") < F.col("previous_price_value"))
        .select(
            "link", "price_value", "previous_price_value",
            (F.lit(100.0) * (F.col("previous_price_value") - F.col("price_value")) / F.col("previous_price_value")).alias("drop_pct"),
        )
    )


def late_messages(log: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Messages older than some message at a smaller offset of the same partition.

    Rows repeated in the log are first reduced to one per position. The running maximum of
    earlier timestamps is taken inside fixed offset blocks and carried across blocks from a
    per-block summary, so a log partition is never processed by a single task.
    """
    decoded = decode_messages(log)
    link = F.when(F.col("is_object"), F.col("link"))
    positions = decoded.groupBy("topic", "partition", "offset").agg(
        F.max("timestamp").alias("timestamp"), F.max(link).alias("link")
    )
    positions = cut_lineage(positions).withColumn("_block", F.floor(F.col("offset") / F.lit(block_size)))
    w_in = (
        Window.partitionBy("topic", "partition", "_block")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    staged = positions.withColumn("_max_in", F.max("timestamp").over(w_in))
    blocks = staged.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    w_b = (
        Window.partitionBy("topic", "partition")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = blocks.select("topic", "partition", "_block", F.max("_block_max").over(w_b).alias("_max_before"))
    prev_max = F.greatest(F.col("_max_in"), F.col("_max_before"))
    return (
        staged.join(carried, ["topic", "partition", "_block"], "left")
        .withColumn("_prev_max", prev_max)
        .where(F.col("timestamp") < F.col("_prev_max"))
        .select(
            "partition", "offset", "timestamp", "link",
            ((F.unix_micros("_prev_max") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("lateness_seconds"),
        )
    )


def price_change_summary(log: DataFrame) -> DataFrame:
    """Per current listing with a known price: its first known price, its current price (that
    of its latest message), how often the price changed, and the change in percent.

    Built from one aggregation per link over the price history, which already holds only the
    change rows, so even a hot link contributes few rows.
    """
    accepted = cut_lineage(accepted_messages(log))
    hist = price_history(accepted)
    order = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    per_link = hist.groupBy("link").agg(
        F.min_by(F.col("price_value"), F.when(F.col("price_value").isNotNull(), order)).alias("first_price_value"),
        F.count(F.when(F.col("has_prev"), 1)).alias("price_changes"),
    )
    current = latest_per_link(accepted).select(
        "link", price_value(F.col("price")).alias("current_price_value")
    )
    joined = per_link.join(current, "link").where(F.col("first_price_value").isNotNull())
    pct = F.lit(100.0) * (F.col("current_price_value") - F.col("first_price_value")) / F.col("first_price_value")
    return joined.select(
        "link", "first_price_value", "current_price_value", "price_changes",
        F.when(F.col("first_price_value") > 0, pct).alias("change_pct"),
    )
