"""Small hand-built matrices with known answers."""

import numpy as np
import pytest
from corpusflow.operators import graph as G


def planted(spark, groups=(15, 15), terms_per_group=6, seed=7):
    """Documents drawn around one topic per group, plus a lone document
    sharing nothing; made up for the test."""
    rng = np.random.default_rng(seed)
    cells, truth, doc = [], {}, 0
    for g, size in enumerate(groups):
        base = g * 100
        for _ in range(size):
            for t in range(terms_per_group):
                cells.append((doc, base + t, float(1.0 + rng.random())))
            truth[doc] = g
            doc += 1
    cells.append((doc, 999, 1.0))
    truth[doc] = -1
    cell_df = spark.createDataFrame(cells, "doc_id long, term_id int, weight double")
    docs = spark.createDataFrame([(d,) for d in truth], "doc_id long")
    return cell_df, docs, truth


def same_partition(got, want):
    pairs = {}
    for d, c in want.items():
        if c < 0:
            assert got[d] == -1
            continue
        pairs.setdefault(c, set()).add(got[d])
    assert all(len(v) == 1 and -1 not in v for v in pairs.values())
    assert len({next(iter(v)) for v in pairs.values()}) == len(pairs)


def test_connected_components_of_a_path_and_a_pair(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11)], "a long, b long")
    got = dict(G.connected_components(edges).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


def test_spanning_forest_breaks_ties_consistently(spark):
    # A square with equal weights and one heavy diagonal.
    edges = spark.createDataFrame(
        [(1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0), (1, 4, 1.0), (1, 3, 5.0)],
        "a long, b long, weight double",
    )
    forest = G.minimum_spanning_forest(edges).collect()
    assert len(forest) == 3
    assert sum(r[2] for r in forest) == pytest.approx(3.0)


def test_connected_components_of_two_centres_sharing_a_leaf(spark):
    # 1-3 and 2-3 look like two stars until 3 is seen to have two centres.
    edges = spark.createDataFrame([(1, 3), (2, 3), (7, 9), (8, 9)], "a long, b long")
    got = dict(G.connected_components(edges).collect())
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7}
