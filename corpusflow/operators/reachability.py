"""The minimum spanning forest of the mutual-reachability graph, without all its edges.

Documents are split into blocks. For every pair of blocks, one task grows a spanning
forest of the edges between them and returns only that, which is at most one edge per
document. A lightest forest of the whole graph lies within those edges, since an edge
that closes a circle of lighter ones in a part does so in the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.operators import graph as G
from corpusflow.operators import similarity as S
from corpusflow.session import cut_lineage


def _forest_between(group: pa.Table) -> pa.Table:
    """``(a, b, weight)``: a minimum spanning forest of the edges between two blocks, or
    within one.

    Trees grow by their lightest edge. The edges of a document are made when it joins a
    tree, so that a task never holds more than those of one document.
    """
    ids, first, node = np.unique(
        group["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    terms, term = np.unique(group["term_id"].to_numpy(), return_inverse=True)
    u, core = group["u"].to_numpy(), group["core"].to_numpy()[first]
    i, j = group["_i"][0].as_py(), group["_j"][0].as_py()
    # Each block has its own terms; a document meets those that hold its terms in the other.
    second = (group["_block"].to_numpy() == j) & (i != j)
    own, other = term + second * len(terms), term + (~second & (i != j)) * len(terms)

    by_term, by_node = np.argsort(own, kind="stable"), np.argsort(node, kind="stable")
    starts = np.searchsorted(own[by_term], np.arange(2 * len(terms) + 1))
    held_by, held = node[by_term], u[by_term]
    cells = np.searchsorted(node[by_node], np.arange(len(ids) + 1))
    low, counts, u = starts[other][by_node], np.diff(starts)[other][by_node], u[by_node]

    weight, parent = np.full(len(ids), np.inf), np.zeros(len(ids), np.int64)
    # Documents of a tree are infinitely far away, so that no edge leads back to them.
    far, roots, edges = core.copy(), iter(range(len(ids))), []
    for _ in range(len(ids)):
        new = int(weight.argmin())
        if weight[new] < np.inf:
            edges.append((parent[new], new, weight[new]))
        else:
            new = next(n for n in roots if far[n] < np.inf)
        weight[new] = far[new] = np.inf
        at = slice(cells[new], cells[new + 1])
        n = counts[at]
        place = np.arange(n.sum()) + np.repeat(low[at] - np.cumsum(n) + n, n)
        sims = np.bincount(held_by[place], np.repeat(u[at], n) * held[place], len(ids))
        near = np.flatnonzero(sims > 0.5 * 10.0**-S.STABLE_DECIMALS)
        distance = 1.0 - np.minimum(np.round(sims[near], S.STABLE_DECIMALS), 1.0)
        # Rounded like core distances, so that equal ones tie.
        distance = np.round(distance, S.STABLE_DECIMALS)
        reached = np.maximum(np.maximum(distance, core[new]), far[near])
        lighter = reached < weight[near]
        near = near[lighter]
        weight[near], parent[near] = reached[lighter], new
    a, b, weights = (np.array(c) for c in zip(*edges)) if edges else (np.zeros(0, int),) * 3
    a, b = ids[a], ids[b]
    return pa.table(
        {"a": np.minimum(a, b), "b": np.maximum(a, b), "weight": weights.astype(float)}
    )


def reachability_forest(
    cells: DataFrame, docs: DataFrame, min_samples: int = 5, steps: tuple[float, ...] = ()
) -> DataFrame:
    """``(a, b, weight)`` with a < b: a minimum spanning forest of the edges that
    ``similarity.mutual_reachability`` returns.

    With ``steps``, edges up to each of those weights join documents first, and later
    steps only carry edges between the components that are left.
    """
    reachable = S.reachable_cells(cells, docs, min_samples)
    edges = cut_lineage(
        S.in_block_pairs(reachable)
        .applyInArrow(_forest_between, "a long, b long, weight double")
        .select("a", "b", "weight", F.col("a").alias("ca"), F.col("b").alias("cb"))
    )
    forest = None
    for limit in (*steps, float("inf")):
        # The lightest edge between two components stands for all of them.
        lightest = cut_lineage(
            edges.filter(F.col("weight") <= limit)
            .groupBy(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b"))
            .agg(F.min(F.struct("weight", "a", "b")).alias("edge"))
            .withColumn("weight", F.col("edge.weight"))
        )
        links, merged = G.spanning_forest_with_components(lightest)
        grown = links.select("a", "b").join(lightest, ["a", "b"]).select("edge.a", "edge.b", "edge.weight")
        forest = grown if forest is None else forest.unionByName(grown)
        if limit < float("inf"):
            ends = [merged.select(F.col("node").alias(c), F.col("component").alias(f"_{c}")) for c in ("ca", "cb")]
            edges = cut_lineage(
                edges.join(ends[0], "ca", "left")
                .join(ends[1], "cb", "left")
                .select("a", "b", "weight", *(F.coalesce(f"_{c}", c).alias(c) for c in ("ca", "cb")))
                .filter(F.col("ca") != F.col("cb"))
            )
    return forest
