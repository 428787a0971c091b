"""The cluster tree against a plain one-machine tree on made-up forests."""

from collections import defaultdict

import numpy as np
import pytest
from corpusflow.operators.cluster_tree import clusters_of_forest


def components(ids, edges):
    group = {i: {i} for i in ids}
    for a, b, _ in edges:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {frozenset(g) for g in group.values()}


def plain_tree(ids, edges, smallest):
    """Cuts the forest from the root down, one weight at a time, and returns the chosen sets."""

    def best(members, inside, born):
        """Stability and clusters of the best choice among a cluster and those below it."""
        start, leaving = members, 0.0
        while inside:
            weight = max(w for *_, w in inside)
            lighter = [e for e in inside if e[2] < weight]
            parts = [c for c in components(members, lighter) if len(c) >= smallest]
            lost = len(members) - (len(parts[0]) if len(parts) == 1 else 0)
            leaving += lost / max(weight, 1e-12)
            if len(parts) != 1:
                below = [best(c, [e for e in lighter if e[0] in c], weight) for c in parts]
                stability = leaving - len(start) / max(born, 1e-12)
                total = sum(s for s, _ in below)
                if total > stability:
                    return total, [c for _, chosen in below for c in chosen]
                return stability, [start]
            members = parts[0]
            inside = [e for e in lighter if e[0] in members]
        return 0.0, []

    edges = [e for e in edges if e[2] < 1.0]
    tops = [c for c in components(ids, edges) if len(c) >= smallest]
    if len(tops) == 1:
        # The only tree is the root itself: look for the clusters below its first split.
        members, inside = tops[0], [e for e in edges if e[0] in tops[0]]
        while inside:
            weight = max(w for *_, w in inside)
            inside = [e for e in inside if e[2] < weight]
            parts = [c for c in components(members, inside) if len(c) >= smallest]
            if len(parts) != 1:
                found = [best(c, [e for e in inside if e[0] in c], weight)[1] for c in parts]
                return {c for chosen in found for c in chosen}
            members = parts[0]
            inside = [e for e in inside if e[0] in members]
        return set()
    found = [best(c, [e for e in edges if e[0] in c], 1.0)[1] for c in tops]
    return {c for chosen in found for c in chosen}


def chosen_sets(rows):
    groups = defaultdict(set)
    for doc, cluster in rows:
        if cluster >= 0:
            groups[cluster].add(doc)
    assert list(sorted(groups, key=lambda c: min(groups[c]))) == list(range(len(groups)))
    return {frozenset(g) for g in groups.values()}


def check(spark, ids, edges, smallest, **bands):
    forest = spark.createDataFrame(edges, "a long, b long, weight double")
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    got = clusters_of_forest(forest, docs, smallest, **bands).collect()
    assert sorted(r[0] for r in got) == sorted(ids)
    want = plain_tree(ids, edges, smallest)
    assert chosen_sets(got) == want
    return want


@pytest.mark.parametrize("seed, n_weights", [(1, 10_000), (2, 12)])
def test_random_forests(spark, seed, n_weights):
    rng = np.random.default_rng(seed)
    ids = (rng.permutation(600) * 7).tolist()
    edges = [
        (ids[i], ids[int(rng.integers(max(0, i - 30), i))], int(rng.integers(0, n_weights)) / n_weights)
        for i in range(1, 600)
        if i % 290
    ]
    assert check(spark, ids, edges, 8, band_edges=150)


def test_no_edges_leave_noise(spark):
    assert check(spark, [1, 2, 3], [(1, 2, 1.0)], 2) == set()
