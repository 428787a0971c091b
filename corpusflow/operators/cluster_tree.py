"""The HDBSCAN cluster tree of a spanning forest, from every distinct edge weight.

Edges join components from the lightest to the heaviest. A component is a cluster once
it has ``min_cluster_size`` documents; it ends where it meets another one, and both
become children of a new cluster. A cluster's stability is complete at that moment, so
whether it beats its children is decided on the way up.

Edges are taken in bands of rising weight. Within a band, components that its edges
connect are independent of all others: each such group is one task's work, and only
its sums go on to the next band. All edges of one weight act at once, so the result
does not depend on their order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.corpus import assign_row_index
from corpusflow.operators.graph import connected_components
from corpusflow.session import cut_lineage

NOISE = -1

# Edges of a band. A task holds at most one band, and all edges of a single weight.
BAND_EDGES = 1_000_000

# Documents at a distance of 0 leave a cluster at this distance.
_NEAREST = 1e-12
# The distance at which separate trees of the forest meet.
_ROOT_DISTANCE = 1.0

# A component: its documents and, once it is a cluster, that cluster's number, the sum of
# 1 / distance at which its documents leave it, and the best stability of its children.
_STATE = "node long, size long, cluster long, leaving double, children double"
# What a group reports: ``joined`` gives the cluster of a small component's documents (or
# none yet), ``ended`` a cluster's parent and whether it beats its children, and ``open``
# the state of the component that the group has become.
_EVENTS = f"kind string, parent long, kept boolean, {_STATE}"


class _Component:
    """A connected part of a group while its edges are being added."""

    __slots__ = ("size", "cluster", "leaving", "children", "waiting")

    def __init__(self, size, cluster=None, leaving=0.0, children=0.0, waiting=()):
        self.size, self.cluster, self.leaving, self.children = size, cluster, leaving, children
        self.waiting = list(waiting)  # nodes whose documents have no cluster yet


def _grow(nodes: pd.DataFrame, edges: pd.DataFrame, min_cluster_size: int) -> pd.DataFrame:
    """Adds the edges of one group by rising weight and reports what happens."""
    parts, events, root = {}, [], {}
    for row in nodes.itertuples():
        has_cluster = not pd.isna(row.cluster)
        parts[row.node] = _Component(
            row.size, int(row.cluster) if has_cluster else None, row.leaving, row.children,
            () if has_cluster else (row.node,),
        )

    def find(node):
        while (up := root.get(node, node)) != node:
            root[node] = root.get(up, up)
            node = up
        return node

    def met(pieces: list[_Component], weight: float, edge: int) -> _Component:
        """The component that results when ``pieces`` meet at one weight."""
        distance = max(weight, _NEAREST)
        clusters = [p for p in pieces if p.cluster is not None]
        size = sum(p.size for p in pieces)
        waiting = [node for p in pieces for node in p.waiting]
        if not clusters and size < min_cluster_size:
            return _Component(size, waiting=waiting)
        if len(clusters) == 1:
            whole = clusters[0]
            whole.leaving += (size - whole.size) / distance
            whole.size = size
        else:
            whole = _Component(size, edge, size / distance)
            for part in clusters:
                stability = part.leaving - part.size / distance
                kept = stability >= part.children
                whole.children += max(stability, part.children)
                events.append(("ended", edge, kept, None, None, part.cluster, None, None))
        events.extend(("joined", None, None, node, None, whole.cluster, None, None) for node in waiting)
        whole.waiting = []
        return whole

    for weight, same in edges.sort_values(["weight", "edge"]).groupby("weight", sort=True):
        meeting = {}
        for a, b, edge in zip(same["a"], same["b"], same["edge"]):
            a, b = find(a), find(b)
            if a == b:
                continue
            left, first = meeting.pop(a, None) or ([parts.pop(a)], edge)
            right, second = meeting.pop(b, None) or ([parts.pop(b)], edge)
            if len(left) < len(right):
                a, b, left, right = b, a, right, left
            root[b] = a
            left.extend(right)
            meeting[a] = (left, min(first, second))
        for node, (pieces, edge) in meeting.items():
            parts[node] = met(pieces, weight, edge)

    name = int(nodes["node"].min())
    for part in parts.values():
        events.extend(("joined", name, None, node, None, None, None, None) for node in part.waiting)
        events.append(
            ("open", None, None, name, part.size, part.cluster, part.leaving, part.children)
        )
    columns = ["kind", "parent", "kept", "node", "size", "cluster", "leaving", "children"]
    return pd.DataFrame(events, columns=columns).astype(
        {"parent": "Int64", "kept": "boolean", "node": "Int64", "size": "Int64", "cluster": "Int64"}
    )


def _bands(edges: DataFrame, band_edges: int) -> list[float]:
    """Upper weights of bands of about ``band_edges`` edges; equal weights share a band."""
    n_bands = -(-edges.count() // band_edges)
    shares = [(i + 1) / n_bands for i in range(n_bands - 1)]
    limits = edges.approxQuantile("weight", shares, 0.1 / n_bands) if shares else []
    return [*sorted(set(limits)), float("inf")]


def _topmost_kept(ended: DataFrame) -> DataFrame:
    """``(cluster, chosen)``: the highest cluster above each, or itself, that beats its
    children; null if none does.

    Pointers to the parent double their reach in every round.
    """
    state = ended.select(
        "cluster", F.col("parent").alias("up"), F.when(F.col("kept"), F.col("cluster")).alias("chosen")
    )
    while True:
        state = cut_lineage(state)
        if state.filter(F.col("up").isNotNull()).isEmpty():
            return state.select("cluster", "chosen")
        above = state.select(
            F.col("cluster").alias("up"), F.col("up").alias("_up"), F.col("chosen").alias("_chosen")
        )
        state = state.join(above, "up", "left").select(
            "cluster", F.col("_up").alias("up"), F.coalesce("_chosen", "chosen").alias("chosen")
        )


def clusters_of_forest(
    forest: DataFrame, docs: DataFrame, min_cluster_size: int, band_edges: int = BAND_EDGES
) -> DataFrame:
    """``(doc_id, cluster)``: the most stable clusters of a spanning forest, -1 for noise.

    ``forest`` holds ``(a, b, weight)``. Trees meet at distance 1 in a root, which is
    never a cluster itself; heavier edges add nothing to that. Clusters are numbered by
    their smallest document.
    """
    edges = cut_lineage(
        forest.filter(F.col("weight") < _ROOT_DISTANCE).withColumn(
            "edge", F.monotonically_increasing_id()
        )
    )
    ids = docs.select("doc_id").distinct()
    # The component of every document, and the first cluster that it is part of.
    place = cut_lineage(
        ids.select("doc_id", F.col("doc_id").alias("node"), F.lit(None).cast("long").alias("first"))
    )
    zero = F.lit(0.0)
    states = place.select(
        "node", F.lit(1).cast("long").alias("size"), F.col("first").alias("cluster"),
        zero.alias("leaving"), zero.alias("children"),
    )
    ended, lower = None, float("-inf")

    def grow(key, nodes, group_edges):
        return _grow(nodes, group_edges, min_cluster_size)

    for upper in _bands(edges, band_edges):
        band = edges.filter((F.col("weight") > lower) & (F.col("weight") <= upper))
        ends = [place.select(F.col("doc_id").alias(e), F.col("node").alias(f"_{e}")) for e in "ab"]
        linked = cut_lineage(
            band.join(ends[0], "a")
            .join(ends[1], "b")
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"), "weight", "edge")
        )
        groups = cut_lineage(connected_components(linked))
        nodes = states.join(groups, "node")
        of_edges = linked.join(
            groups.select(F.col("node").alias("a"), F.col("component").alias("group")), "a"
        )
        events = cut_lineage(
            nodes.groupBy("component")
            .cogroup(of_edges.groupBy("group"))
            .applyInPandas(grow, _EVENTS)
        )
        found = events.filter("kind = 'ended'").select("cluster", "parent", "kept")
        ended = found if ended is None else ended.unionByName(found)
        grown = events.filter("kind = 'open'").select(*[c.split()[0] for c in _STATE.split(", ")])
        states = cut_lineage(states.join(groups, "node", "left_anti").unionByName(grown))
        joined = events.filter("kind = 'joined' and cluster is not null").select(
            "node", F.col("cluster").alias("_first")
        )
        place = cut_lineage(
            place.join(groups, "node", "left")
            .join(joined, "node", "left")
            .select(
                "doc_id",
                F.coalesce("component", "node").alias("node"),
                F.coalesce("first", "_first").alias("first"),
            )
        )
        lower = upper

    tops = states.filter(F.col("cluster").isNotNull())
    several = tops.count() > 1
    stable = F.col("leaving") - F.col("size") / _ROOT_DISTANCE >= F.col("children")
    roots = tops.select(
        "cluster", F.lit(None).cast("long").alias("parent"), (F.lit(several) & stable).alias("kept")
    )
    chosen = _topmost_kept(ended.unionByName(roots))
    members = cut_lineage(
        place.join(chosen, place["first"] == chosen["cluster"])
        .filter(F.col("chosen").isNotNull())
        .select("doc_id", "chosen")
    )
    firsts = members.groupBy("chosen").agg(F.min("doc_id").alias("smallest"))
    numbers = assign_row_index(firsts, ["smallest"], name="cluster").select("chosen", "cluster")
    return ids.join(members.join(numbers, "chosen"), "doc_id", "left").select(
        "doc_id", F.coalesce("cluster", F.lit(NOISE)).cast("int").alias("cluster")
    )
