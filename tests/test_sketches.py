"""Approximate reports stay within their stated error against exact counts."""

import math
from collections import Counter

from pyspark.sql import functions as F

from homeledger.functions.text import price_value, utc_day
from homeledger.operators import messages as M
from homeledger.operators import sketches
from homeledger.sources.tables import read_messages


def test_distinct_links_per_day_within_five_percent(spark, sf001):
    accepted = M.accepted_messages(read_messages(spark, sf001))
    exact = {
        r["day"]: r["n"]
        for r in accepted.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(F.countDistinct("link").alias("n")).collect()
    }
    approx = {r["day"]: r["approx_links"] for r in sketches.approx_distinct_links_per_day(accepted).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_are_group_values_near_the_exact_rank(spark, sf001):
    latest = M.latest_listings(read_messages(spark, sf001))
    values = {}
    for r in latest.select("bedrooms", price_value(F.col("price")).alias("pv")).where("pv is not null").collect():
        values.setdefault(r["bedrooms"], []).append(r["pv"])
    for r in sketches.approx_price_quantiles_by_bedrooms(latest).collect():
        vals = sorted(values[r["bedrooms"]])
        n = len(vals)
        assert r["priced"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitter_estimates_stay_within_a_thousandth_when_memory_is_short(spark):
    # Made-up log: three frequent links among 60,000 that occur once.
    rows = spark.range(100_000).selectExpr("CASE WHEN id < 60000 THEN concat('once-', id) ELSE concat('often-', id % 3) END AS link")
    got = {r["link"]: r["approx_messages"] for r in sketches.approx_top_links(rows.repartition(5)).collect()}
    assert set(got) == {"often-0", "often-1", "often-2"}
    assert all(abs(n - 40_000 / 3) <= 101 for n in got.values())


def test_top_links_report_the_heavy_and_not_the_light(spark, sf001):
    accepted = M.accepted_messages(read_messages(spark, sf001))
    exact = Counter(r["link"] for r in accepted.select("link").collect())
    n = sum(exact.values())
    got = {r["link"]: r["approx_messages"] for r in sketches.approx_top_links(accepted).collect()}
    assert all(link in got for link, c in exact.items() if c >= 0.01 * n)
    assert all(exact[link] >= 0.005 * n for link in got)
    assert all(abs(got[link] - exact[link]) <= 0.001 * n for link in got)
