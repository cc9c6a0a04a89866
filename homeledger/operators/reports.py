"""Reports over the current listing table, the message log and the page fetch log.

All are grouped aggregates. Spark aggregates partially on each input partition before the
shuffle, so a hot key (a busy area, a heavily republished link) moves as one row per partition.
Shares divide by a one-row total joined on a constant key: the joined side is one row by
construction, so broadcasting it is safe at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.text import (
    address_key,
    bedroom_count,
    lease_years,
    money_amount,
    price_value,
    strip_ws,
    utc_day,
    utc_micros,
)
from homeledger.operators.messages import ORDER_FIELDS, classify_messages, latest_by
from homeledger.schemas import MALFORMED_JSON, MISSING_LINK, STORED_FIELDS
from homeledger.session import cut_lineage


def with_share(grouped: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add ``share`` = count / sum of counts, the sum coming from a one-row aggregate."""
    total = grouped.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
    return (
        grouped.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .withColumn(share_col, F.col(count_col) / F.col("_total"))
        .drop("_one", "_total")
    )


# ---------------------------------------------------------------------------------------------
# Area of a listing, from its detail page fetches


def detail_page_areas(pages: DataFrame) -> DataFrame:
    """Per detail URL, the search_location of its latest fetch that has one (url, area)."""
    located = pages.where((F.col("kind") == "detail") & F.col("search_location").isNotNull())
    return latest_by(
        located.select("url", "search_location", "fetched_at", "page_id"),
        "url",
        [F.col("fetched_at").desc(), F.col("page_id").desc()],
    ).select("url", F.col("search_location").alias("area"))


def with_area(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Current listings with ``area``; NULL when no located detail fetch has the link's URL."""
    areas = detail_page_areas(pages)
    return latest.join(areas, latest["link"] == areas["url"], "left").drop("url")


def listings_per_area(latest: DataFrame, pages: DataFrame) -> DataFrame:
    grouped = with_area(latest, pages).groupBy("area").agg(F.count(F.lit(1)).alias("listings"))
    return with_share(grouped, "listings")


def price_per_bedroom_by_area(latest: DataFrame, pages: DataFrame) -> DataFrame:
    df = with_area(latest, pages).select(
        "area",
        price_value(F.col("price")).alias("pv"),
        bedroom_count(F.col("bedrooms")).alias("beds"),
    ).where(F.col("pv").isNotNull() & (F.col("beds") >= 1))
    return df.groupBy("area").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("pv") / F.col("beds")).alias("avg_price_per_bedroom"),
    )


def top_priced_listings_per_area(latest: DataFrame, pages: DataFrame, k: int = 5) -> DataFrame:
    """The k most expensive current listings of each area, ties broken by link ascending.

    ``row_number() <= k`` keeps at most k rows per area on each partition before the shuffle.
    """
    df = with_area(latest, pages).select(
        "area", "link", "address", price_value(F.col("price")).alias("price_value")
    ).where(F.col("price_value").isNotNull())
    w = Window.partitionBy("area").orderBy(F.col("price_value").desc(), F.col("link").asc())
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("area", "rank", "link", "price_value", "address")
    )


# ---------------------------------------------------------------------------------------------
# Current listings


def price_stats_by_bedrooms(latest: DataFrame) -> DataFrame:
    pv = price_value(F.col("price"))
    return latest.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(pv).alias("priced"),
        F.min(pv).alias("min_price"),
        F.max(pv).alias("max_price"),
        F.avg(pv).alias("avg_price"),
    )


def listing_counts_by_tenure(latest: DataFrame) -> DataFrame:
    grouped = latest.groupBy("tenure").agg(F.count(F.lit(1)).alias("listings"))
    return with_share(grouped, "listings")


def tax_band_distribution(latest: DataFrame) -> DataFrame:
    return latest.groupBy(F.upper(F.col("council_tax_band")).alias("band")).agg(
        F.count(F.lit(1)).alias("listings")
    )


def short_lease_listings(latest: DataFrame, threshold: int = 80) -> DataFrame:
    return latest.select(
        "link",
        lease_years(F.col("time_remaining_on_lease")).alias("lease_years"),
        "tenure",
        price_value(F.col("price")).alias("price_value"),
    ).where(F.col("lease_years") < threshold)


def leasehold_costs_by_tenure(latest: DataFrame) -> DataFrame:
    sc = money_amount(F.col("service_charge"))
    gr = money_amount(F.col("ground_rent"))
    return latest.groupBy("tenure").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(sc).alias("with_service_charge"),
        F.count(gr).alias("with_ground_rent"),
        F.avg(sc).alias("avg_service_charge"),
        F.max(sc).alias("max_service_charge"),
        F.avg(gr).alias("avg_ground_rent"),
        F.max(gr).alias("max_ground_rent"),
    )


def room_mix(latest: DataFrame) -> DataFrame:
    return latest.groupBy("bedrooms", "bathrooms").agg(F.count(F.lit(1)).alias("listings"))


def stale_listings(latest: DataFrame, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    """Listings whose latest message is earlier than ``cutoff`` (a UTC timestamp)."""
    cut_micros = F.lit(utc_micros(cutoff))
    ts_micros = F.unix_micros(F.col("timestamp"))
    return latest.where(ts_micros < cut_micros).select(
        "link", "timestamp", ((cut_micros - ts_micros) / F.lit(86_400e6)).alias("days_since")
    )


def relisted_addresses(latest: DataFrame) -> DataFrame:
    """Address keys (white space and case folded) shared by two or more current links."""
    keyed = latest.where(F.col("address").isNotNull()).select(
        address_key(F.col("address")).alias("address_key"), "link"
    ).where(F.col("address_key") != "")
    return (
        keyed.groupBy("address_key")
        .agg(F.count(F.lit(1)).alias("links"), F.sort_array(F.collect_list("link")).alias("link_list"))
        .where(F.col("links") >= 2)
    )


def shared_pictures_across_links(latest: DataFrame) -> DataFrame:
    pics = latest.where(F.col("pictures").isNotNull()).select(
        "link", F.explode(F.array_distinct("pictures")).alias("url")
    )
    return pics.groupBy("url").agg(F.count(F.lit(1)).alias("links")).where(F.col("links") >= 2)


def listing_field_completeness(latest: DataFrame) -> DataFrame:
    """NULL, empty ('' or empty list) and filled counts per stored field, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in STORED_FIELDS:
        c = F.col(f)
        empty = F.size(c) == 0 if f == "pictures" else c == ""
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"{f}__nulls"), F.count(F.when(empty, 1)).alias(f"{f}__empties")]
    one = latest.agg(*aggs)
    rows = ", ".join(f"'{f}', `{f}__nulls`, `{f}__empties`" for f in STORED_FIELDS)
    return one.selectExpr(f"stack({len(STORED_FIELDS)}, {rows}) as (field, nulls, empties)", "_n").select(
        "field", "nulls", "empties", (F.col("_n") - F.col("nulls") - F.col("empties")).alias("filled")
    )


def store_vs_log_diff(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Reconcile the stored snapshot with the log's current records, field by field."""
    s = store.select(*[F.col(f).alias(f"s_{f}") for f in STORED_FIELDS])
    lg = latest.select(*[F.col(f).alias(f"l_{f}") for f in STORED_FIELDS])
    j = s.join(lg, s["s_link"] == lg["l_link"], "full_outer")

    def same(f: str) -> Column:
        eq = F.col(f"s_{f}").eqNullSafe(F.col(f"l_{f}"))
        if f == "pictures":
            eq = eq | (F.col("s_pictures").isNull() & (F.size(F.col("l_pictures")) == 0))
        return eq

    diffs = F.filter(F.array(*[F.when(~same(f), F.lit(f)) for f in STORED_FIELDS]), lambda x: x.isNotNull())
    status = (
        F.when(F.col("s_link").isNull(), F.lit("new"))
        .when(F.col("l_link").isNull(), F.lit("not_in_log"))
        .when(F.size(diffs) == 0, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        F.coalesce(F.col("s_link"), F.col("l_link")).alias("link"), status.alias("status"), diffs.alias("_d")
    ).select(
        "link", "status",
        F.when(F.col("status") == "changed", F.col("_d")).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


# ---------------------------------------------------------------------------------------------
# Message log


def distinct_positions(classified: DataFrame, *cols: str) -> DataFrame:
    """One row per (topic, partition, offset); rows repeated whole in the log are identical."""
    return classified.groupBy("topic", "partition", "offset").agg(*[F.max(c).alias(c) for c in cols])


def daily_message_volume(log: DataFrame) -> DataFrame:
    pos = distinct_positions(classify_messages(log), "timestamp", "reason", "link")
    day = utc_day(F.col("timestamp"))
    reason = F.col("reason")
    return pos.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(reason.isNull(), 1)).alias("accepted"),
        F.count(F.when(reason == MALFORMED_JSON, 1)).alias("malformed_json"),
        F.count(F.when(reason == MISSING_LINK, 1)).alias("missing_link"),
        F.countDistinct(F.when(reason.isNull(), F.col("link"))).alias("distinct_links"),
    )


def accepted_positions(log: DataFrame) -> DataFrame:
    """Distinct positions of accepted messages with link, timestamp and payload digest."""
    c = classify_messages(log).where(F.col("reason").isNull())
    return c.select(
        "topic", "partition", "offset", "timestamp", "link",
        F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("size"),
    )


def top_republished_links(log: DataFrame, k: int = 20) -> DataFrame:
    """The k links with most distinct messages; a global top-k keeps k rows per partition."""
    pos = accepted_positions(log).select("topic", "partition", "offset", "link").distinct()
    per_link = pos.groupBy("link").agg(F.count(F.lit(1)).alias("messages"))
    top = per_link.orderBy(F.col("messages").desc(), F.col("link").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("link").asc()))
    )
    total = per_link.agg(F.sum("messages").alias("_total")).withColumn("_one", F.lit(1))
    return (
        ranked.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select("rank", "link", "messages", (F.col("messages") / F.col("_total")).alias("share"))
    )


def duplicate_message_deliveries(log: DataFrame) -> DataFrame:
    """Groups of one link and one payload delivered at two or more distinct positions.

    Payloads are grouped by their SHA-256 digest and length instead of their bytes, so the
    shuffle carries 40 bytes per message rather than the payload.
    """
    pos = accepted_positions(log).groupBy("topic", "partition", "offset", "link", "digest", "size").agg(
        F.max("timestamp").alias("timestamp")
    )
    return (
        pos.groupBy("link", "digest", "size")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
        .select("link", "copies", "first_timestamp", "last_timestamp")
    )


def offset_gap_report(log: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, distinct offsets, repeated rows and missing offsets.

    Distinct offsets are counted after a first aggregation by (topic, partition, offset), which
    spreads even a single busy log partition over all tasks.
    """
    per_offset = log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
    ).withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))


def new_listings_per_day(accepted: DataFrame) -> DataFrame:
    first = accepted.groupBy("link").agg(F.min("timestamp").alias("first_seen"))
    return first.groupBy(utc_day(F.col("first_seen")).alias("day")).agg(F.count(F.lit(1)).alias("new_links"))


# ---------------------------------------------------------------------------------------------
# Page fetch log


def daily_page_fetches(pages: DataFrame) -> DataFrame:
    return pages.groupBy("kind", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("pages"), F.countDistinct("url").alias("distinct_urls")
    ).withColumn("refetch_ratio", F.col("pages") / F.col("distinct_urls"))


def unmatched_search_locations(pages: DataFrame, areas: DataFrame) -> DataFrame:
    """Results-page search locations naming no configured area, with a loose-match suggestion."""
    results = pages.where(F.col("kind") == "results").groupBy("search_location").agg(
        F.count(F.lit(1)).alias("pages")
    )
    names = areas.select(F.col("name"))
    unmatched = results.join(names, results["search_location"] == names["name"], "left_anti")
    loose = areas.select(
        F.lower(strip_ws(F.col("name"))).alias("_k"),
        F.col("name").alias("suggestion"),
    )
    loose = loose.groupBy("_k").agg(F.min("suggestion").alias("suggestion"))
    keyed = unmatched.withColumn("_k", F.lower(strip_ws(F.col("search_location"))))
    return keyed.join(loose, "_k", "left").select("search_location", "pages", "suggestion")


# ---------------------------------------------------------------------------------------------
# Time on market and area price levels


def listing_lifetimes(accepted: DataFrame) -> DataFrame:
    """Per link: first and last message time, distinct messages and days between them.

    Positions are first reduced to one row each (a repeated row counts once); the hot link's
    rows are spread over tasks by position before they are combined per link.
    """
    pos = accepted.groupBy("link", "partition", "offset").agg(F.max("timestamp").alias("timestamp"))
    per_link = pos.groupBy("link").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
    )
    span = F.unix_micros(F.col("last_seen")) - F.unix_micros(F.col("first_seen"))
    return per_link.withColumn("days_listed", span / F.lit(86_400e6))


def weekly_area_supply(accepted: DataFrame, pages: DataFrame) -> DataFrame:
    """Per search area and week (Monday, UTC): links first seen and links last seen that week.

    First and last sight are the link's earliest and latest accepted message. Both are partial
    aggregates per link, so a hot link moves one row per input partition; each link then adds
    one row per event to a grouped count.
    """
    per_link = accepted.groupBy("link").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    areas = detail_page_areas(pages)
    located = per_link.join(areas, per_link["link"] == areas["url"], "left")

    def week(c: str) -> Column:
        return F.trunc(utc_day(F.col(c)), "week")

    events = located.select(
        "area",
        F.explode(F.array(
            F.struct(week("first_seen").alias("week"), F.lit(True).alias("first")),
            F.struct(week("last_seen").alias("week"), F.lit(False).alias("first")),
        )).alias("e"),
    )
    return events.groupBy("area", F.col("e.week").alias("week")).agg(
        F.count(F.when(F.col("e.first"), 1)).alias("new_links"),
        F.count(F.when(~F.col("e.first"), 1)).alias("last_seen_links"),
    )


def area_month_price_summary(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Current listings per area and UTC month of their latest message, with the mean price."""
    pv = price_value(F.col("price"))
    month = F.trunc(utc_day(F.col("timestamp")), "month")
    return with_area(latest, pages).groupBy("area", month.alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(pv).alias("priced"),
        F.avg(pv).alias("avg_price_value"),
    )


def listing_price_index_by_area_month(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Exact lower quartile, median and upper quartile of current prices per area and UTC month.

    ``percentile`` keeps a count per distinct value and combines the counts map-side, so a busy
    area moves as one small value histogram per input partition, not as its rows.
    """
    pv = price_value(F.col("price"))
    month = F.trunc(utc_day(F.col("timestamp")), "month")
    q = F.percentile(pv, [0.25, 0.5, 0.75])
    grouped = with_area(latest, pages).groupBy("area", month.alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(pv).alias("priced"),
        q.alias("_q"),
    )
    return grouped.select(
        "area", "month", "listings", "priced",
        F.col("_q")[0].alias("q1_price_value"),
        F.col("_q")[1].alias("median_price_value"),
        F.col("_q")[2].alias("q3_price_value"),
    )


def relisting_price_change(accepted: DataFrame) -> DataFrame:
    """For each address under two or more current links, earliest listing against latest one.

    A link's listing time is its first accepted message; its address and price are those of its
    latest message. Both come from one aggregate per link, so the log is read and parsed once.
    Per address the earliest and latest listings (ties by link) are picked with ``min_by`` /
    ``max_by``, which combine map-side, so an address shared by a third of all links still moves
    one row per input partition.
    """
    position = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    per_link = accepted.groupBy("link").agg(
        F.min("timestamp").alias("first_seen"),
        F.max_by(F.struct("address", "price"), position).alias("_cur"),
    )
    keyed = (
        per_link.where(F.col("_cur.address").isNotNull())
        .select(address_key(F.col("_cur.address")).alias("address_key"), "link", "first_seen", "_cur.price")
        .where(F.col("address_key") != "")
    )
    listing = F.struct(F.col("link"), F.col("first_seen"), price_value(F.col("price")).alias("pv"))
    order = F.struct(F.col("first_seen"), F.col("link"))
    per_address = (
        keyed.groupBy("address_key")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.min_by(listing, order).alias("_e"),
            F.max_by(listing, order).alias("_l"),
        )
        .where(F.col("links") >= 2)
    )
    change = F.col("_l.pv") - F.col("_e.pv")
    return per_address.select(
        "address_key", "links",
        F.col("_e.link").alias("earlier_link"),
        F.col("_e.first_seen").alias("earlier_first_seen"),
        F.col("_e.pv").alias("earlier_price_value"),
        F.col("_l.link").alias("later_link"),
        F.col("_l.first_seen").alias("later_first_seen"),
        F.col("_l.pv").alias("later_price_value"),
        change.alias("price_change"),
        F.when(F.col("_e.pv") > 0, F.lit(100.0) * change / F.col("_e.pv")).alias("change_pct"),
    )


def floor_plan_coverage_by_area(latest: DataFrame, pages: DataFrame, details: DataFrame) -> DataFrame:
    """Per area: current listings, those with a fetched detail page, and those whose latest
    detail fetch shows at least one floor plan, with the share of listings that have plans.

    ``details`` are parsed detail fetches; only (url, page, time, flag) rows leave the parse, so
    no HTML moves in the shuffles.
    """
    flags = details.select("url", "page_id", "fetched_at", (F.size("floor_plans") > 0).alias("has_plans"))
    plans = latest_by(flags, "url", [F.col("fetched_at").desc(), F.col("page_id").desc()]).select(
        F.col("url").alias("_url"), "has_plans"
    )
    located = with_area(latest, pages)
    joined = located.join(plans, located["link"] == plans["_url"], "left")
    grouped = joined.groupBy("area").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("_url").alias("with_detail_page"),
        F.count(F.when(F.col("has_plans"), F.lit(1))).alias("with_floor_plans"),
    )
    return grouped.withColumn("share", F.col("with_floor_plans") / F.col("listings"))


def area_days_on_market(accepted: DataFrame, pages: DataFrame, gone_after_days: int = 7) -> DataFrame:
    """Per search area, how many whole days listings that have left the market were listed.

    A link has left the market when its last accepted message is more than ``gone_after_days``
    days before the last accepted message of the whole log. Its days listed are the whole days
    between its first and its last accepted message. Per area (NULL when no located detail fetch
    has the link's URL): links gone, exact lower quartile, median and upper quartile of days
    listed, and their mean.

    First and last sight are partial aggregates per link, computed once; the end of the log is
    their one-row maximum, joined by broadcast. Days listed are whole days, so the ``percentile``
    buffer of a busy area holds one count per distinct day count, bounded by the span of the log.
    """
    per_link = cut_lineage(
        accepted.groupBy("link").agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )
    log_end = per_link.agg(F.max(F.unix_micros(F.col("last_seen"))).alias("_end")).withColumn("_one", F.lit(1))
    last_micros = F.unix_micros(F.col("last_seen"))
    gone = (
        per_link.withColumn("_one", F.lit(1))
        .join(F.broadcast(log_end), "_one")
        .where(last_micros < F.col("_end") - F.lit(gone_after_days * 86_400_000_000))
        .select(
            "link",
            F.floor((last_micros - F.unix_micros(F.col("first_seen"))) / F.lit(86_400e6)).alias("days_listed"),
        )
    )
    areas = detail_page_areas(pages)
    located = gone.join(areas, gone["link"] == areas["url"], "left")
    q = F.percentile(F.col("days_listed"), [0.25, 0.5, 0.75])
    grouped = located.groupBy("area").agg(
        F.count(F.lit(1)).alias("gone_links"),
        q.alias("_q"),
        F.avg("days_listed").alias("avg_days_listed"),
    )
    return grouped.select(
        "area", "gone_links",
        F.col("_q")[0].alias("q1_days_listed"),
        F.col("_q")[1].alias("median_days_listed"),
        F.col("_q")[2].alias("q3_days_listed"),
        "avg_days_listed",
    )


def area_price_cut_rate(latest: DataFrame, first_cuts: DataFrame, pages: DataFrame) -> DataFrame:
    """Per search area and UTC month of the latest message: current listings and those ever cut.

    ``first_cuts`` holds one row per link whose price ever fell (``sequences.first_price_cuts``).
    The share of cut listings shows how soft each area's asking prices are. The cut links are
    one row per link, so the left join against the current listings keeps one row per listing.
    """
    cut_links = first_cuts.select("link", F.lit(True).alias("_cut"))
    month = F.trunc(utc_day(F.col("timestamp")), "month")
    grouped = (
        with_area(latest.select("link", "timestamp"), pages)
        .join(cut_links, "link", "left")
        .groupBy("area", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("listings"), F.count("_cut").alias("cut_listings"))
    )
    return grouped.withColumn("cut_share", F.col("cut_listings") / F.col("listings"))


def tenure_price_gap_by_area(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Per search area, exact median cleaned price of current freehold and leasehold listings.

    Freehold is the tenure ``Freehold``; leasehold is any tenure starting with ``Leasehold``
    (council leaseholds included). Other tenures are left out. The ratio of the leasehold to the
    freehold median shows what a lease costs in each area; it is NULL when either median is
    missing or the freehold median is 0. As in the price index, ``percentile`` keeps a count per
    distinct price and combines the counts map-side.
    """
    pv = price_value(F.col("price"))
    tenure = F.col("tenure")
    free = F.when(tenure == "Freehold", pv)
    lease = F.when(tenure.startswith("Leasehold"), pv)
    grouped = with_area(latest, pages).groupBy("area").agg(
        F.count(free).alias("freehold_priced"),
        F.count(lease).alias("leasehold_priced"),
        F.percentile(free, 0.5).alias("freehold_median_price_value"),
        F.percentile(lease, 0.5).alias("leasehold_median_price_value"),
    )
    return grouped.withColumn(
        "leasehold_to_freehold",
        F.try_divide(F.col("leasehold_median_price_value"), F.col("freehold_median_price_value")),
    )


def area_bedroom_price_ladder(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Per search area and bedroom count, the exact median cleaned current price and its step.

    Only listings whose bedrooms text is one to three digits and whose price is known count.
    ``step_from_one_fewer`` is the median minus the same area's median at one bedroom fewer,
    NULL where that rung is missing, so it shows what an extra bedroom costs in each area. The
    medians are partial aggregates per (area, bedrooms); the step is a join of that small
    result with itself (NULL areas matched to each other).
    """
    beds = F.col("bedrooms")
    rooms = F.when(beds.rlike("^[0-9]{1,3}\\z"), beds.cast("int"))
    priced = (
        with_area(latest, pages)
        .select("area", rooms.alias("bedrooms"), price_value(F.col("price")).alias("pv"))
        .where(F.col("bedrooms").isNotNull() & F.col("pv").isNotNull())
    )
    rungs = priced.groupBy("area", "bedrooms").agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile(F.col("pv"), 0.5).alias("median_price_value"),
    )
    lower = rungs.select(
        F.col("area").alias("_area"),
        (F.col("bedrooms") + 1).alias("_bedrooms"),
        F.col("median_price_value").alias("_lower_median"),
    )
    joined = rungs.join(
        lower,
        rungs["area"].eqNullSafe(lower["_area"]) & (rungs["bedrooms"] == lower["_bedrooms"]),
        "left",
    )
    return joined.select(
        "area", "bedrooms", "priced", "median_price_value",
        (F.col("median_price_value") - F.col("_lower_median")).alias("step_from_one_fewer"),
    )


def service_charge_per_area(latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Per search area, current leasehold listings and the service charges they state.

    Leasehold is any tenure starting with ``Leasehold``. The charge is the stated amount
    ('£' followed by digits and commas). Per area: leasehold listings, those with a charge, and
    the exact median and the largest charge, to compare the running costs of flats. The median
    keeps a count per distinct charge, combined map-side.
    """
    sc = money_amount(F.col("service_charge"))
    lease = with_area(latest, pages).where(F.col("tenure").startswith("Leasehold"))
    return lease.groupBy("area").agg(
        F.count(F.lit(1)).alias("leasehold_listings"),
        F.count(sc).alias("with_service_charge"),
        F.percentile(sc, 0.5).alias("median_service_charge"),
        F.max(sc).alias("max_service_charge"),
    )
