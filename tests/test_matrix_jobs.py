import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.plans import matrix as PX


def dense_matrix(spark, folder):
    """The saved matrix as a dense NumPy array, rows in doc_id order (small tables only)."""
    docs = sorted(r[0] for r in PX.matrix_docs(spark, folder).select("doc_id").collect())
    pos = {d: i for i, d in enumerate(docs)}
    width = PX.n_features(spark, folder)
    x = np.zeros((len(docs), width))
    for d, t, w in PX.matrix_cells(spark, folder).collect():
        x[pos[d], t] = w
    return docs, x


def test_kmeans_is_a_stable_partition(spark, sf001):
    docs, x = dense_matrix(spark, sf001)
    got = dict(PX.kmeans(spark, sf001).collect())
    labels = np.array([got[d] for d in docs])
    assert set(labels) == {0, 1}
    means = [x[labels == c].mean(axis=0) for c in (0, 1)]
    dist = np.stack([np.linalg.norm(x - m, axis=1) for m in means], axis=1)
    own = dist[np.arange(len(docs)), labels]
    assert np.all(own <= dist.min(axis=1) * (1 + 1e-9) + 1e-12)


def brute_dbscan(x, docs, eps=0.7, min_samples=5):
    norms = np.linalg.norm(x, axis=1)
    unit = np.divide(x, norms[:, None], out=np.zeros_like(x), where=norms[:, None] > 0)
    d = 1.0 - unit @ unit.T
    near = d <= eps + 1e-12
    zero = norms == 0
    near[zero, :] = False
    near[:, zero] = False
    np.fill_diagonal(near, True)
    core = near.sum(axis=1) >= min_samples
    comp = -np.ones(len(docs), dtype=int)
    n = 0
    for i in range(len(docs)):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = n
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = n
                        stack.append(k)
            n += 1
    out = comp.copy()
    for i in range(len(docs)):
        if not core[i]:
            adj = [comp[k] for k in np.nonzero(near[i] & core)[0]]
            out[i] = min(adj) if adj else -1
    return {d: int(c) for d, c in zip(docs, out)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dbscan_matches_brute_force(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    docs, x = dense_matrix(spark, folder)
    assert dict(PX.dbscan(spark, folder).collect()) == brute_dbscan(x, docs)


def test_spanning_forest_laws(spark, sf001):
    edges = PX.mutual_reachability(spark, sf001).collect()
    forest = PX.minimum_spanning_forest(spark, sf001).collect()
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    best = 0.0
    for a, b, w in sorted(edges, key=lambda e: (e[2], e[0], e[1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            best += w
    vertices = {v for a, b, _ in edges for v in (a, b)}
    components = len({find(v) for v in vertices})
    assert len(forest) == len(vertices) - components
    assert sum(w for _, _, w in forest) == pytest.approx(best, rel=1e-9)
    assert all(a < b for a, b, _ in forest)


def test_project_svd_laws(spark, sf001):
    docs, x = dense_matrix(spark, sf001)
    s = np.linalg.svd(x, compute_uv=False)
    got = {r[0]: (r[1], r[2]) for r in PX.project_svd(spark, sf001).collect()}
    xy = np.array([got[d] for d in docs])
    assert (xy[:, 0] ** 2).sum() == pytest.approx(s[0] ** 2, rel=1e-6)
    assert (xy[:, 1] ** 2).sum() == pytest.approx(s[1] ** 2, rel=1e-6)
    assert (xy[:, 0] * xy[:, 1]).sum() == pytest.approx(0.0, abs=1e-6 * s[0] ** 2)


def test_tsne_affinities_sum_to_one_half(spark, sf001):
    # Every row's conditional distribution sums to 1, so the N rows sum to N;
    # split over unordered pairs and divided by 2N, that is one half.
    rows = PX.tsne_affinities(spark, sf001).collect()
    assert sum(r[2] for r in rows) == pytest.approx(0.5, rel=1e-9)
    assert all(r[0] < r[1] and r[2] > 0 for r in rows)


def test_umap_graph_weights_are_fuzzy(spark, sf001):
    rows = PX.umap_fuzzy_graph(spark, sf001).collect()
    assert rows and all(r[0] < r[1] and 0 < r[2] <= 1 + 1e-12 for r in rows)


def test_evaluation_runs_cover_every_run(spark, sf001):
    runs = {r[0] for r in PX.cluster_runs(spark, sf001).select("run_id").distinct().collect()}
    scored = PX.evaluate_cluster_runs(spark, sf001)
    assert {r[0] for r in scored.select("run_id").collect()} == runs
    assert scored.filter(F.col("accuracy") > 1).count() == 0


def brute_tsne(x, docs, perplexity=30.0):
    n = len(docs)
    k = min(n - 1, int(3 * perplexity + 1))
    sq = (x * x).sum(axis=1)
    d = np.maximum(sq[:, None] + sq[None, :] - 2 * x @ x.T, 0.0)
    cond = np.zeros((n, n))
    for i in range(n):
        order = sorted((d[i, j], docs[j], j) for j in range(n) if j != i)[:k]
        dist = np.array([o[0] for o in order]) - order[0][0]
        lo, hi = -60.0, 60.0
        for _ in range(200):
            beta = np.exp((lo + hi) / 2)
            w = np.exp(-beta * dist)
            h = np.log(w.sum()) + beta * (w * dist).sum() / w.sum()
            lo, hi = ((lo + hi) / 2, hi) if h > np.log(perplexity) else (lo, (lo + hi) / 2)
        w = np.exp(-np.exp((lo + hi) / 2) * dist)
        if k >= perplexity:
            p = w / w.sum()
            assert 2 ** (-(p * np.log2(np.where(p > 0, p, 1))).sum()) == pytest.approx(perplexity, rel=1e-5)
        for (_, _, j), v in zip(order, w / w.sum()):
            cond[i, j] = v
    sym = (cond + cond.T) / (2 * n)
    return {
        (docs[i], docs[j]): sym[i, j]
        for i in range(n)
        for j in range(i + 1, n)
        if sym[i, j] > 0
    }


def test_tsne_affinities_match_brute_force_at_larger_scale(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.1")
    docs, x = dense_matrix(spark, folder)
    want = brute_tsne(x, docs)
    got = {(r[0], r[1]): r[2] for r in PX.tsne_affinities(spark, folder).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-4)


def brute_umap(x, docs, k=15):
    n = len(docs)
    norms = np.linalg.norm(x, axis=1)
    unit = np.divide(x, norms[:, None], out=np.zeros_like(x), where=norms[:, None] > 0)
    d = 1.0 - unit @ unit.T
    zero = norms == 0
    d[zero, :] = 1.0
    d[:, zero] = 1.0
    w = np.zeros((n, n))
    target = np.log2(k)
    for i in range(n):
        order = sorted((d[i, j], docs[j], j) for j in range(n) if j != i)[: k - 1]
        dist = np.array([o[0] for o in order])
        positive = dist[dist > 0]
        rho = positive.min() if len(positive) else 0.0
        gap = np.maximum(0.0, dist - rho)
        lo, hi = -60.0, 60.0
        for _ in range(200):
            mid = (lo + hi) / 2
            s = np.exp(-gap / np.exp(mid)).sum()
            lo, hi = (lo, mid) if s > target else (mid, hi)
        sigma = np.exp((lo + hi) / 2)
        for (_, _, j), v in zip(order, np.exp(-gap / sigma)):
            w[i, j] = v
    merged = w + w.T - w * w.T
    return {
        (docs[i], docs[j]): merged[i, j]
        for i in range(n)
        for j in range(i + 1, n)
        if w[i, j] > 0 or w[j, i] > 0
    }


def test_umap_graph_matches_brute_force_at_larger_scale(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.1")
    docs, x = dense_matrix(spark, folder)
    want = brute_umap(x, docs)
    got = {(r[0], r[1]): r[2] for r in PX.umap_fuzzy_graph(spark, folder).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-4, abs=1e-12)
