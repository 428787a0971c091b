"""Graph algorithms on edge tables: connected components and minimum
spanning forests.

Both are iterative Spark jobs. Each round is a handful of joins and grouped
aggregates over the edge table; the round's result is checkpointed to the
shared checkpoint folder so lineage stays one round deep and a lost
executor recomputes at most one round. Both raise if they have not
converged within their round limit instead of returning a partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.session import cut_lineage


def _oriented(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Distinct undirected edges as ``(u, v)`` with ``u < v``; loops dropped."""
    return (
        edges.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour
    (or itself)."""
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
    return _oriented(
        both.filter(F.col("y") > F.col("x")).join(smallest, "x").select(
            F.col("y").alias("a"), F.col("m").alias("b")
        )
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    smallest = e.groupBy("v").agg(F.min("u").alias("m"))
    linked = e.join(smallest, "v")
    return _oriented(
        linked.select(F.col("u").alias("a"), F.col("m").alias("b")).unionByName(
            linked.select(F.col("v").alias("a"), F.col("m").alias("b"))
        )
    )


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node
    is both a smaller and a larger end of an edge, and every larger end has
    exactly one edge."""
    ends = e.select(F.col("u").alias("n"), F.lit(1).alias("cu"), F.lit(0).alias("cv")).unionByName(
        e.select(F.col("v").alias("n"), F.lit(0).alias("cu"), F.lit(1).alias("cv"))
    )
    per_node = ends.groupBy("n").agg(F.sum("cu").alias("cu"), F.sum("cv").alias("cv"))
    bad = per_node.filter(((F.col("cu") > 0) & (F.col("cv") > 0)) | (F.col("cv") > 1))
    return bad.isEmpty()


def connected_components(
    edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100
) -> DataFrame:
    """``(node, component)`` for every node with an edge; ``component`` is the
    smallest node of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest node in O(log^2 n)
    rounds. Isolated nodes are not in the output.
    """
    e = _oriented(edges, a, b).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = cut_lineage(_small_star(_large_star(e)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = e.select("u").distinct()
    return e.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        roots.select(F.col("u").alias("node"), F.col("u").alias("component"))
    ).groupBy("node").agg(F.min("component").alias("component"))


def _merged(picks: DataFrame) -> DataFrame:
    """``(node, component)`` when every node joins the one it picked.

    Picks of a minimum edge close no cycles but those of two nodes that pick each other;
    the smaller of the two becomes the root. Pointers then double their reach in every
    round.
    """
    back = picks.select(F.col("node").alias("up"), F.col("up").alias("_up"))
    pointers = picks.join(back, "up").select(
        "node",
        F.when((F.col("_up") == F.col("node")) & (F.col("node") < F.col("up")), F.col("node"))
        .otherwise(F.col("up"))
        .alias("up"),
    )
    pointers = cut_lineage(pointers)
    while True:
        further = pointers.select(F.col("node").alias("up"), F.col("up").alias("_up"))
        furthest = pointers.select(F.col("node").alias("_up"), F.col("up").alias("_top"))
        # Two jumps a round, so that fewer rounds have to be stored.
        pointers = cut_lineage(
            pointers.join(further, "up")
            .join(furthest, "_up")
            .select("node", F.col("_top").alias("up"), (F.col("_top") != F.col("up")).alias("moved"))
        )
        if pointers.filter("moved").isEmpty():
            return pointers.select("node", F.col("up").alias("component"))


def spanning_forest_with_components(
    edges: DataFrame, weight: str = "weight", max_rounds: int = 64
) -> tuple[DataFrame, DataFrame]:
    """A minimum spanning forest ``(a, b, weight)`` with a < b, and the tree
    ``(node, component)`` of every node with an edge.

    Borůvka rounds: every component picks its lightest outgoing edge under the total
    order (weight, a, b), which makes the picks cycle-free; picked edges join the forest
    and their components merge. Each round at least halves the number of components
    that still have outgoing edges, and only edges between components go on.
    """
    left = cut_lineage(
        edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.col(weight).alias("w")
        )
        .filter(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .agg(F.min("w").alias("w"))
        .select("a", "b", "w", F.col("a").alias("ca"), F.col("b").alias("cb"))
    )
    ends = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    labels = ends.withColumn("component", F.col("node"))
    forest = left.select("a", "b", "w").limit(0)
    for _ in range(max_rounds):
        if left.isEmpty():
            return forest.select("a", "b", F.col("w").alias("weight")), labels
        key = F.struct("w", "a", "b")
        picks = cut_lineage(
            left.select(F.col("ca").alias("node"), F.col("cb").alias("up"), key.alias("k"))
            .unionByName(left.select(F.col("cb").alias("node"), F.col("ca").alias("up"), key.alias("k")))
            .groupBy("node")
            .agg(F.min(F.struct("k", "up")).alias("best"))
            .select("node", "best.up", "best.k")
        )
        forest = forest.unionByName(picks.select("k.a", "k.b", "k.w").distinct())
        merged = _merged(picks.select("node", "up"))
        to = merged.select(F.col("node").alias("component"), F.col("component").alias("_to"))
        labels = labels.join(to, "component", "left").select(
            "node", F.coalesce("_to", "component").alias("component")
        )
        sides = [merged.select(F.col("node").alias(c), F.col("component").alias(f"_{c}")) for c in ("ca", "cb")]
        left = cut_lineage(
            left.join(sides[0], "ca")
            .join(sides[1], "cb")
            .filter(F.col("_ca") != F.col("_cb"))
            .select("a", "b", "w", F.col("_ca").alias("ca"), F.col("_cb").alias("cb"))
        )
    raise RuntimeError(f"spanning forest did not converge in {max_rounds} rounds")


def minimum_spanning_forest(
    edges: DataFrame, weight: str = "weight", max_rounds: int = 64
) -> DataFrame:
    """``(a, b, weight)`` with a < b: a minimum spanning forest of ``edges``."""
    return spanning_forest_with_components(edges, weight, max_rounds)[0]
