"""Listing groups equal the connected components found by a plain union-find."""

from homeledger.functions.text import address_key
from homeledger.operators import groups
from homeledger.operators import messages as M
from homeledger.sources.tables import read_messages
from pyspark.sql import functions as F


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for link, token in edges:
        a, b = find(link), find(("t", token))
        if a != b:
            parent[a] = b
    members = {}
    for link, _ in edges:
        members.setdefault(find(link), set()).add(link)
    return {link: (min(ms), len(ms)) for ms in members.values() for link in ms if len(ms) >= 2}


def test_groups_match_union_find(spark, data_root):
    for sf in ("sf0.01", "odd"):
        latest = M.latest_listings(read_messages(spark, f"{data_root}/{sf}")).cache()
        rows = latest.select("link", "pictures", address_key(F.col("address")).alias("k")).collect()
        edges = [(r["link"], "p:" + p) for r in rows for p in (r["pictures"] or [])]
        edges += [(r["link"], "a:" + r["k"]) for r in rows if r["k"]]
        expected = _components(edges)
        got = {r["link"]: (r["group_id"], r["group_size"]) for r in groups.picture_linked_listing_groups(latest).collect()}
        assert got == expected and len(got) > 0


def test_long_chain_settles_in_few_rounds(spark):
    import random

    # A made-up chain of 300 listings, each sharing one photo with the next, named in random
    # order, plus one address shared by a few of them and two listings of their own.
    rng = random.Random(7)
    names = [f"L{i:04d}" for i in range(300)]
    rng.shuffle(names)
    edges = [(names[i], f"p:{i}") for i in range(299)] + [(names[i + 1], f"p:{i}") for i in range(299)]
    edges += [(names[i], "a:1 high st") for i in (5, 150, 290)]
    edges += [("M0001", "p:solo"), ("M0002", "p:other")]
    df = spark.createDataFrame(edges, "link string, token string")
    got = {r["link"]: r["group_id"] for r in groups.connected_links(df, max_rounds=12).collect()}
    want = _components(edges)
    assert {k: v for k, v in got.items() if k in want} == {k: v[0] for k, v in want.items()}
    assert got["M0001"] == "M0001" and got["M0002"] == "M0002"
    assert set(got.values()) == {min(names), "M0001", "M0002"}
