"""Scoring cluster assignments against known labels.

Assignments are rows ``(run_id, doc_id, cluster)``; truth is ``(doc_id,
label_id)`` with 0/1 codes. Every score is one grouped aggregate per run, so
any number of runs is scored in a single pass over the assignments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOISE = -1


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def drop_noise(assignments: DataFrame, truth: DataFrame) -> DataFrame:
    """Assignments paired with their true label, noise and unlabelled rows out."""
    labelled = truth.filter(F.col("label_id").isNotNull()).select("doc_id", "label_id")
    return assignments.filter(F.col("cluster") != NOISE).join(labelled, "doc_id")


def binarize_clusters(assignments: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Adds ``bin``: the rank of the cluster id among the run's distinct ids from 0,
    and ``n_clusters``.

    The distinct ids per run are a small table (one row per cluster); the
    ranking is a window over that table only, joined back by key.
    """
    kept = assignments.filter(F.col("cluster") != NOISE)
    ids = kept.select(run_col, "cluster").distinct()
    ranked = ids.select(
        run_col,
        "cluster",
        (F.dense_rank().over(_by_run(run_col)) - 1).cast("int").alias("bin"),
        F.count(F.lit(1)).over(_whole_run(run_col)).cast("int").alias("n_clusters"),
    )
    return kept.join(ranked, [run_col, "cluster"])


def _by_run(run_col: str):
    return Window.partitionBy(run_col).orderBy("cluster")


def _whole_run(run_col: str):
    return Window.partitionBy(run_col)


def confusion_scores(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    """Class-1 precision, recall, F1 and accuracy from confusion counts."""
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = _ratio(F.lit(2.0) * precision * recall, precision + recall)
    accuracy = _ratio(tp + tn, tp + fp + fn + tn)
    return [
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        accuracy.alias("accuracy"),
    ]


def binary_metrics(pairs: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Scores of two-cluster runs with the lower id predicting 0, no flipping.

    ``pairs`` is ``binarize_clusters`` output with ``label_id``, null where a
    document has no true label: such rows count nowhere, but a run of them alone
    still has its row.
    """
    two = pairs.filter(F.col("n_clusters") == 2)
    pred, truth = F.col("bin"), F.col("label_id")
    counts = two.groupBy(run_col).agg(
        F.count_if((pred == 1) & (truth == 1)).cast("long").alias("tp"),
        F.count_if((pred == 1) & (truth == 0)).cast("long").alias("fp"),
        F.count_if((pred == 0) & (truth == 1)).cast("long").alias("fn"),
        F.count_if((pred == 0) & (truth == 0)).cast("long").alias("tn"),
    )
    c = [F.col(x) for x in ("tp", "fp", "fn", "tn")]
    return counts.select(run_col, *c, *confusion_scores(*c))


def evaluate_clusterings(
    assignments: DataFrame, truth: DataFrame, run_col: str = "run_id"
) -> DataFrame:
    """Best-mapping scores per run: ``n_scored, n_noise, mapping`` and four scores.

    Two clusters: the lower id predicts 0 ('direct') or 1 ('flipped'),
    whichever gives the higher accuracy, ties to 'direct'. Three or more:
    each cluster predicts its majority label, ties to 0 ('majority'). Fewer
    than two: zeros, mapping 'none'. Noise is counted, not scored.

    Work is one aggregate to per-(run, cluster) label counts, which are tiny,
    then one aggregate per run.
    """
    labelled = truth.filter(F.col("label_id").isNotNull()).select("doc_id", "label_id")
    rows = assignments.select(run_col, "doc_id", "cluster").distinct().join(labelled, "doc_id")
    per_cluster = rows.groupBy(run_col, "cluster").agg(
        F.count_if(F.col("label_id") == 1).cast("long").alias("n1"),
        F.count_if(F.col("label_id") == 0).cast("long").alias("n0"),
    )
    ranked = binarize_clusters(per_cluster, run_col)
    noise = per_cluster.filter(F.col("cluster") == NOISE).select(
        run_col, (F.col("n0") + F.col("n1")).alias("n_noise")
    )
    n_clusters = F.col("n_clusters")
    direct_pred1 = F.col("bin") == 1
    majority_pred1 = F.col("n1") > F.col("n0")

    def counts(pred1: Column, prefix: str) -> list[Column]:
        return [
            F.sum(F.when(pred1, F.col("n1")).otherwise(0)).alias(f"{prefix}tp"),
            F.sum(F.when(pred1, F.col("n0")).otherwise(0)).alias(f"{prefix}fp"),
            F.sum(F.when(~pred1, F.col("n1")).otherwise(0)).alias(f"{prefix}fn"),
            F.sum(F.when(~pred1, F.col("n0")).otherwise(0)).alias(f"{prefix}tn"),
        ]

    per_run = ranked.groupBy(run_col).agg(
        F.max(n_clusters).alias("n_clusters"),
        F.sum(F.col("n0") + F.col("n1")).cast("long").alias("n_scored"),
        *counts(direct_pred1, "d_"),
        *counts(majority_pred1, "m_"),
    )

    def scores(tp: str, fp: str, fn: str, tn: str) -> Column:
        cols = confusion_scores(*(F.col(x) for x in (tp, fp, fn, tn)))
        return F.struct(*cols)

    direct = scores("d_tp", "d_fp", "d_fn", "d_tn")
    # The flipped mapping swaps predictions: tp<->fn, fp<->tn.
    flipped = scores("d_fn", "d_tn", "d_tp", "d_fp")
    majority = scores("m_tp", "m_fp", "m_fn", "m_tn")
    zero = F.struct(*(F.lit(0.0).alias(n) for n in ("precision", "recall", "f1", "accuracy")))
    mapping = (
        F.when(n_clusters < 2, F.lit("none"))
        .when(n_clusters > 2, F.lit("majority"))
        .when(flipped["accuracy"] > direct["accuracy"], F.lit("flipped"))
        .otherwise(F.lit("direct"))
    )
    chosen = (
        F.when(F.col("mapping") == "none", zero)
        .when(F.col("mapping") == "majority", majority)
        .when(F.col("mapping") == "flipped", flipped)
        .otherwise(direct)
    )
    if "algorithm" in assignments.columns:
        runs = assignments.groupBy(run_col).agg(F.min("algorithm").alias("algorithm"))
    else:
        runs = assignments.select(run_col).distinct()
    scored = (
        runs.join(per_run, run_col, "left")
        .join(noise, run_col, "left")
        .withColumn("n_clusters", F.coalesce(n_clusters, F.lit(0)))
        .withColumn("mapping", mapping)
        .withColumn("_s", chosen)
    )
    return scored.select(
        run_col,
        *[c for c in runs.columns if c != run_col],
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        F.coalesce(F.col("n_noise"), F.lit(0)).cast("long").alias("n_noise"),
        "mapping",
        *(F.col("_s")[n].alias(n) for n in ("precision", "recall", "f1", "accuracy")),
    )

