"""Jobs over the saved weight matrix: vectors, similarity joins, clustering,
layouts and scores.

The matrix is three tables: ``matrix_docs`` (one row per matrix row, with
its recorded label), ``term_weights`` (non-zero cells) and ``vocabulary``
(columns). Rows without cells are still rows: every job takes N from
``matrix_docs`` and left-joins results back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import clustering as K
from corpusflow.operators import evaluation as E
from corpusflow.operators import layout as L
from corpusflow.operators import similarity as S
from corpusflow.operators.corpus import encode_labels
from corpusflow.operators.reachability import reachability_forest
from corpusflow.sources.tables import (
    CLUSTER_RUNS,
    EMBEDDINGS,
    MATRIX_DOCS,
    SPEECH_DOCS,
    SPEECH_WEIGHTS,
    TERM_WEIGHTS,
    VOCABULARY,
    read_table,
)


def matrix_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MATRIX_DOCS)


def matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-zero cells ``(doc_id, term_id, weight)``."""
    cells = read_table(spark, tables_dir, TERM_WEIGHTS).select("doc_id", "term_id", "weight")
    return cells.filter(F.col("weight") != 0).dropDuplicates(["doc_id", "term_id"])


def n_features(spark: SparkSession, tables_dir: str) -> int:
    return read_table(spark, tables_dir, VOCABULARY).count()


def truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, label, label_id)``: 0 for exactly 'UK', 1 for exactly 'US'."""
    return encode_labels(matrix_docs(spark, tables_dir)).select("doc_id", "label", "label_id")


def cluster_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cluster assignments, exact repeats removed."""
    return read_table(spark, tables_dir, CLUSTER_RUNS).select(
        "run_id", "algorithm", "doc_id", "cluster"
    ).distinct()


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.assemble_vectors(
        matrix_cells(spark, tables_dir),
        matrix_docs(spark, tables_dir),
        n_features(spark, tables_dir),
    )


# --- vectors, similarity and graphs ------------------------------------------


def assemble_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse vector per matrix row: ``(doc_id, size, indices, values)``."""
    return vectors(spark, tables_dir)


def cosine_radius_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All document pairs within cosine distance 0.7."""
    return S.cosine_radius_join(matrix_cells(spark, tables_dir), 0.7)


def cosine_radius_join_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of dense embeddings within cosine distance 0.7."""
    return S.dense_cosine_radius_join(read_table(spark, tables_dir, EMBEDDINGS), eps=0.7)


def cosine_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other documents of every matrix row."""
    return S.cosine_knn(matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), 5)


def mutual_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual-reachability weights of documents sharing a term (min_samples 5)."""
    return S.mutual_reachability(matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), 5)


def minimum_spanning_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A minimum spanning forest of the mutual-reachability graph."""
    return reachability_forest(matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), 5)


# --- clustering ---------------------------------------------------------------


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-cluster Euclidean k-means (seed 42, up to 300 rounds)."""
    return K.kmeans(vectors(spark, tables_dir), k=2, seed=42, max_iter=300)


def dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN under cosine distance, eps 0.7, min_samples 5."""
    return K.dbscan(matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), 0.7, 5)


def speech_matrix(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cells and rows of the matrix of single speeches."""
    return read_table(spark, tables_dir, SPEECH_WEIGHTS), read_table(spark, tables_dir, SPEECH_DOCS)


def hdbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The debates that single speeches belong to, by HDBSCAN under cosine distance
    (min_cluster_size 10, min_samples 5)."""
    cells, docs = speech_matrix(spark, tables_dir)
    return K.hdbscan(cells, docs, 10, 5)


def hdbscan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same clustering of the saved document matrix, whose rows have true labels."""
    return K.hdbscan(matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), 10, 5)


def hdbscan_quantile_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeches clustered at 16 quantile distance levels of the spanning forest."""
    cells, docs = speech_matrix(spark, tables_dir)
    return K.hdbscan_ladder(cells, docs, 10, 5, 16)


GMM_DIMENSIONS = 10


def gaussian_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-component full-covariance mixture over a 10-dimensional SVD projection."""
    cells = matrix_cells(spark, tables_dir)
    docs = matrix_docs(spark, tables_dir)
    vecs = vectors(spark, tables_dir)
    n_rows = docs.count()
    dims = max(1, min(GMM_DIMENSIONS, n_rows - 1))
    names = tuple(f"c{i}" for i in range(dims))
    projected = L.project_svd(cells, docs, vecs, dims, names).checkpoint()
    return K.gaussian_mixture(projected, list(names), k=2, seed=42)


# --- evaluation -------------------------------------------------------------------


def drop_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored assignments with their true label, noise and unlabelled rows out."""
    runs = cluster_runs(spark, tables_dir).select("run_id", "doc_id", "cluster")
    return E.drop_noise(runs, truth(spark, tables_dir)).select(
        "run_id", "doc_id", "cluster", "label_id"
    )


def binarize_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's non-noise cluster ids ranked densely from 0."""
    runs = cluster_runs(spark, tables_dir).select("run_id", "doc_id", "cluster")
    return E.binarize_clusters(runs).select("run_id", "doc_id", "cluster", "bin", "n_clusters")


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unflipped confusion counts and scores of every two-cluster run."""
    runs = cluster_runs(spark, tables_dir).select("run_id", "doc_id", "cluster")
    pairs = E.binarize_clusters(runs).join(truth(spark, tables_dir), "doc_id", "left")
    return E.binary_metrics(pairs)


def evaluate_cluster_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-mapping precision, recall, F1 and accuracy of every stored run."""
    return E.evaluate_clusterings(cluster_runs(spark, tables_dir), truth(spark, tables_dir))


def compare_clusterings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means, DBSCAN, HDBSCAN and the Gaussian mixture on the saved matrix,
    each scored against the true labels under its best mapping."""
    runs = []
    for run_id, (name, job) in enumerate(
        [
            ("kmeans", kmeans),
            ("dbscan", dbscan),
            ("hdbscan", hdbscan_documents),
            ("gaussian_mixture", gaussian_mixture),
        ]
    ):
        runs.append(
            job(spark, tables_dir).select(
                F.lit(run_id).cast("long").alias("run_id"),
                F.lit(name).alias("algorithm"),
                "doc_id",
                "cluster",
            )
        )
    assignments = runs[0]
    for other in runs[1:]:
        assignments = assignments.unionByName(other)
    return E.evaluate_clusterings(assignments.checkpoint(), truth(spark, tables_dir))


# --- layouts --------------------------------------------------------------------


def project_svd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every matrix row on the two leading right singular vectors."""
    return L.project_svd(
        matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), vectors(spark, tables_dir)
    )


def tsne_affinities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric t-SNE input affinities at perplexity 30."""
    return L.tsne_affinities(matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), 30.0)


def umap_fuzzy_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UMAP's fuzzy cosine neighbour graph with 15 neighbours."""
    return L.umap_fuzzy_graph(matrix_cells(spark, tables_dir), matrix_docs(spark, tables_dir), 15)


def graph_layout_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fuzzy neighbour graph laid out in the plane from the SVD start."""
    start = project_svd(spark, tables_dir).checkpoint()
    return L.graph_layout_2d(umap_fuzzy_graph(spark, tables_dir).checkpoint(), start, epochs=50)


def layout_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of the force layout with each document's k-means cluster:
    ``(doc_id, x, y, cluster)``, the table behind the cluster plots."""
    coords = graph_layout_2d(spark, tables_dir)
    clusters = kmeans(spark, tables_dir)
    return coords.join(clusters, "doc_id", "left").select("doc_id", "x", "y", "cluster")


def scatter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per 20x20 grid cell, per stored run and cluster.

    The layout is a cheap stand-in: x sums a row's weights at even term ids
    and y at odd ones.
    """
    cells = matrix_cells(spark, tables_dir)
    even = F.col("term_id") % 2 == 0
    sums = cells.groupBy("doc_id").agg(
        F.sum(F.when(even, F.col("weight")).otherwise(0.0)).alias("_x"),
        F.sum(F.when(~even, F.col("weight")).otherwise(0.0)).alias("_y"),
    )
    coords = matrix_docs(spark, tables_dir).select("doc_id").join(sums, "doc_id", "left").select(
        "doc_id",
        F.coalesce("_x", F.lit(0.0)).alias("x"),
        F.coalesce("_y", F.lit(0.0)).alias("y"),
    )
    runs = cluster_runs(spark, tables_dir).select("run_id", "doc_id", "cluster")
    return L.scatter_table(coords, runs, bins=20)


# --- DuckDB restatements ------------------------------------------------------

_PAIRS_SQL = """
WITH cells AS (SELECT DISTINCT doc_id, term_id, weight FROM term_weights WHERE weight <> 0),
norms AS (SELECT doc_id, sqrt(sum(weight * weight)) AS n FROM cells GROUP BY doc_id),
dots AS (
    SELECT x.doc_id AS a, y.doc_id AS b, sum(x.weight * y.weight) AS dot
    FROM cells x JOIN cells y ON x.term_id = y.term_id AND x.doc_id < y.doc_id
    GROUP BY x.doc_id, y.doc_id
),
dist AS (
    SELECT a, b, greatest(1 - least(dot / (na.n * nb.n), 1.0), 0.0) AS distance
    FROM dots JOIN norms na ON na.doc_id = a JOIN norms nb ON nb.doc_id = b
),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM matrix_docs x, matrix_docs y
    WHERE x.doc_id <> y.doc_id
),
scored AS (
    SELECT p.a, p.b, coalesce(d1.distance, d2.distance, 1.0) AS distance
    FROM pairs p
    LEFT JOIN dist d1 ON d1.a = p.a AND d1.b = p.b
    LEFT JOIN dist d2 ON d2.a = p.b AND d2.b = p.a
),
knn AS (
    SELECT a, CAST(rank AS INTEGER) AS rank, b, distance FROM (
        SELECT a, b, distance, row_number() OVER (PARTITION BY a ORDER BY distance, b) AS rank
        FROM scored
    ) WHERE rank <= 5
)"""

ASSEMBLE_VECTORS_SQL = """
WITH cells AS (SELECT DISTINCT doc_id, term_id, weight FROM term_weights WHERE weight <> 0),
rows AS (
    SELECT doc_id, list(term_id ORDER BY term_id) AS indices, list(weight ORDER BY term_id) AS vals
    FROM cells GROUP BY doc_id
)
SELECT m.doc_id, CAST((SELECT count(*) FROM vocabulary) AS INTEGER) AS size,
       coalesce(r.indices, CAST([] AS INTEGER[])) AS indices,
       coalesce(r.vals, CAST([] AS DOUBLE[])) AS "values"
FROM matrix_docs m LEFT JOIN rows r USING (doc_id)"""

COSINE_RADIUS_JOIN_SQL = _PAIRS_SQL + "\nSELECT a, b, distance FROM dist WHERE distance <= 0.7"

COSINE_KNN_SQL = _PAIRS_SQL + "\nSELECT a, rank, b, distance FROM knn"

MUTUAL_REACHABILITY_SQL = (
    _PAIRS_SQL
    + """,
core AS (
    SELECT m.doc_id, coalesce(k.distance, 1.0) AS core
    FROM matrix_docs m LEFT JOIN knn k ON k.a = m.doc_id AND k.rank = 5
)
SELECT d.a, d.b, greatest(ca.core, cb.core, d.distance) AS weight
FROM dist d JOIN core ca ON ca.doc_id = d.a JOIN core cb ON cb.doc_id = d.b
WHERE d.distance < 1"""
)

_TRUTH_SQL = """
truth AS (
    SELECT doc_id, CASE label WHEN 'UK' THEN 0 WHEN 'US' THEN 1 END AS label_id
    FROM matrix_docs WHERE label IN ('UK', 'US')
),
runs AS (SELECT DISTINCT run_id, algorithm, doc_id, cluster FROM cluster_runs)"""

DROP_NOISE_SQL = (
    "WITH"
    + _TRUTH_SQL
    + """
SELECT r.run_id, r.doc_id, r.cluster, CAST(t.label_id AS INTEGER) AS label_id
FROM runs r JOIN truth t USING (doc_id) WHERE r.cluster <> -1"""
)

_BINS_SQL = """,
kept AS (SELECT run_id, doc_id, cluster FROM runs WHERE cluster <> -1),
ids AS (
    SELECT run_id, cluster,
           CAST(dense_rank() OVER (PARTITION BY run_id ORDER BY cluster) - 1 AS INTEGER) AS bin,
           CAST(count(*) OVER (PARTITION BY run_id) AS INTEGER) AS n_clusters
    FROM (SELECT DISTINCT run_id, cluster FROM kept)
),
bins AS (SELECT k.run_id, k.doc_id, k.cluster, i.bin, i.n_clusters FROM kept k JOIN ids i USING (run_id, cluster))"""

BINARIZE_CLUSTERS_SQL = "WITH" + _TRUTH_SQL + _BINS_SQL + "\nSELECT * FROM bins"

BINARY_METRICS_SQL = (
    "WITH"
    + _TRUTH_SQL
    + _BINS_SQL
    + """,
counts AS (
    SELECT run_id,
           CAST(count(*) FILTER (WHERE bin = 1 AND label_id = 1) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE bin = 1 AND label_id = 0) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE bin = 0 AND label_id = 1) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE bin = 0 AND label_id = 0) AS BIGINT) AS tn
    FROM bins LEFT JOIN truth USING (doc_id) WHERE n_clusters = 2 GROUP BY run_id
),
s AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r
    FROM counts
)
SELECT run_id, tp, fp, fn, tn, p AS precision, r AS recall,
       coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f1,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy
FROM s"""
)

EVALUATE_CLUSTER_RUNS_SQL = (
    "WITH"
    + _TRUTH_SQL
    + """,
scored AS (SELECT DISTINCT run_id, doc_id, cluster, label_id FROM runs JOIN truth USING (doc_id)),
per_cluster AS (
    SELECT run_id, cluster, count(*) FILTER (WHERE label_id = 1) AS n1,
           count(*) FILTER (WHERE label_id = 0) AS n0
    FROM scored GROUP BY run_id, cluster
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY cluster) - 1 AS bin,
           count(*) OVER (PARTITION BY run_id) AS k
    FROM per_cluster WHERE cluster <> -1
),
options AS (
    SELECT run_id, max(k) AS k, sum(n0 + n1) AS n_scored,
           sum(CASE WHEN bin = 1 THEN n1 ELSE 0 END) AS dtp, sum(CASE WHEN bin = 1 THEN n0 ELSE 0 END) AS dfp,
           sum(CASE WHEN bin = 0 THEN n1 ELSE 0 END) AS dfn, sum(CASE WHEN bin = 0 THEN n0 ELSE 0 END) AS dtn,
           sum(CASE WHEN n1 > n0 THEN n1 ELSE 0 END) AS mtp, sum(CASE WHEN n1 > n0 THEN n0 ELSE 0 END) AS mfp,
           sum(CASE WHEN n1 > n0 THEN 0 ELSE n1 END) AS mfn, sum(CASE WHEN n1 > n0 THEN 0 ELSE n0 END) AS mtn
    FROM ranked GROUP BY run_id
),
chosen AS (
    SELECT run_id, n_scored,
           CASE WHEN k < 2 THEN 'none' WHEN k > 2 THEN 'majority'
                WHEN dfn + dfp > dtp + dtn THEN 'flipped' ELSE 'direct' END AS mapping,
           dtp, dfp, dfn, dtn, mtp, mfp, mfn, mtn
    FROM options
),
cm AS (
    SELECT run_id, n_scored, mapping,
           CASE mapping WHEN 'direct' THEN dtp WHEN 'flipped' THEN dfn WHEN 'majority' THEN mtp ELSE 0 END AS tp,
           CASE mapping WHEN 'direct' THEN dfp WHEN 'flipped' THEN dtn WHEN 'majority' THEN mfp ELSE 0 END AS fp,
           CASE mapping WHEN 'direct' THEN dfn WHEN 'flipped' THEN dtp WHEN 'majority' THEN mfn ELSE 0 END AS fn,
           CASE mapping WHEN 'direct' THEN dtn WHEN 'flipped' THEN dfp WHEN 'majority' THEN mtn ELSE 0 END AS tn
    FROM chosen
),
s AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r
    FROM cm
),
all_runs AS (SELECT run_id, min(algorithm) AS algorithm FROM runs GROUP BY run_id),
noise AS (SELECT run_id, n0 + n1 AS n_noise FROM per_cluster WHERE cluster = -1)
SELECT a.run_id, a.algorithm, CAST(coalesce(s.n_scored, 0) AS BIGINT) AS n_scored,
       CAST(coalesce(nz.n_noise, 0) AS BIGINT) AS n_noise, coalesce(s.mapping, 'none') AS mapping,
       CASE WHEN s.mapping IN ('direct', 'flipped', 'majority') THEN s.p ELSE 0.0 END AS precision,
       CASE WHEN s.mapping IN ('direct', 'flipped', 'majority') THEN s.r ELSE 0.0 END AS recall,
       CASE WHEN s.mapping IN ('direct', 'flipped', 'majority')
            THEN coalesce(2 * s.p * s.r / nullif(s.p + s.r, 0), 0.0) ELSE 0.0 END AS f1,
       CASE WHEN s.mapping IN ('direct', 'flipped', 'majority')
            THEN coalesce((s.tp + s.tn) / nullif(s.n_scored, 0), 0.0) ELSE 0.0 END AS accuracy
FROM all_runs a LEFT JOIN s USING (run_id) LEFT JOIN noise nz USING (run_id)"""
)

SCATTER_TABLE_SQL = """
WITH cells AS (SELECT DISTINCT doc_id, term_id, weight FROM term_weights),
xy AS (
    SELECT m.doc_id,
           coalesce(sum(c.weight) FILTER (WHERE c.term_id % 2 = 0), 0.0) AS x,
           coalesce(sum(c.weight) FILTER (WHERE c.term_id % 2 = 1), 0.0) AS y
    FROM matrix_docs m LEFT JOIN cells c USING (doc_id) GROUP BY m.doc_id
),
b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM xy),
cellxy AS (
    SELECT doc_id,
           CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor(20 * (x - x0) / (x1 - x0)), 19) END AS INTEGER) AS ix,
           CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor(20 * (y - y0) / (y1 - y0)), 19) END AS INTEGER) AS iy
    FROM xy, b
)
SELECT r.run_id, r.cluster, c.ix, c.iy, CAST(count(*) AS BIGINT) AS n_docs
FROM (SELECT DISTINCT run_id, doc_id, cluster FROM cluster_runs) r JOIN cellxy c USING (doc_id)
GROUP BY r.run_id, r.cluster, c.ix, c.iy"""
