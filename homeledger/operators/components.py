"""Connected components of an undirected graph, by alternating large-star and small-star rounds.

Each round (Kiveris et al., 2014) is two grouped minima and two joins. The number of rounds grows
with the logarithm of a component's size (squared at worst), not with the length of its longest
path. Each round's edges are checkpointed to the shared folder, so the plan of a round never grows
with the rounds and a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.hot_keys import join_hot_keys_apart
from homeledger.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each undirected edge (a, b) as the two directed rows (a, b) and (b, a)."""
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select("a", "b").unionByName(back)


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    nbr = _both_ways(edges)
    low = nbr.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count(F.lit(1)).alias("n"))
    larger = nbr.where(F.col("b") > F.col("a"))
    return join_hot_keys_apart(larger, low, "a", "n", 2 * count).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("b") < F.col("a"))
    low = down.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    spokes = join_hot_keys_apart(down, low, "a", "n", count).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return spokes.where(F.col("a") != F.col("b")).unionByName(low.select("a", F.col("m").alias("b")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node with an edge to a smaller node has one such edge, to a node with none."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    per_node = ends.groupBy("n").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    bad = per_node.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node that has an edge to a smaller one.

    ``edges`` has columns a and b of one orderable type. ``component`` is the smallest node of the
    node's component; that smallest node itself, and nodes without edges, have no row. Loops and
    repeated edges are ignored. It runs until the graph is settled, unless ``max_rounds`` is given;
    then it raises an error if more rounds are needed.
    """
    graph = cut_lineage(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    rounds = 0
    while not _is_star_forest(graph):
        if rounds == max_rounds:
            raise RuntimeError(f"the components did not settle within {max_rounds} rounds")
        rounds += 1
        count = graph.count()
        starred = cut_lineage(_large_star(graph, count).distinct())
        graph = cut_lineage(_small_star(starred, count).distinct())
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
