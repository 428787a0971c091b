"""How well recorded labels can be learnt from the matrix."""

from __future__ import annotations

from collections.abc import Iterator
from operator import add

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.evaluation import confusion_scores
from corpusflow.session import cut_lineage

FOLDS = 5

# A fit ends once no slope of its loss is steeper than this.
STEEPEST = 1e-6
MOST_STEPS = 100


def _margins(weights: np.ndarray, row: np.ndarray, index: np.ndarray, value: np.ndarray, n: int):
    """Products of ``n`` sparse rows with ``weights``, whose last one is the intercept."""
    return np.bincount(row, value * weights[index], n) + weights[-1]


def _block(rows: Iterator) -> Iterator[tuple]:
    """The rows of a partition as arrays."""
    rows = list(rows)
    if rows:
        row = np.repeat(np.arange(len(rows)), [len(r["indices"]) for r in rows])
        index, value = (np.concatenate([r[c] for r in rows]) for c in ("indices", "values"))
        fold, target = (np.array([r[c] for r in rows]) for c in ("fold", "target"))
        yield fold, target, row, index.astype(np.int64), value.astype(float)


def _fit_without_folds(blocks: RDD, folds: list[int], size: int) -> np.ndarray:
    """For each of ``folds`` the weights of a logistic regression on the rows of all others.

    Newton steps, each solved by conjugate gradients, for all folds at a time: a pass over
    the rows serves every one of them. Only sums as long as the weights leave a task.
    """
    context = blocks.context
    penalty = np.append(np.ones(size), 0.0)

    def summed(weights: np.ndarray, along: np.ndarray | None = None) -> np.ndarray:
        """Slope, curvature of each weight and loss of every fit or, if given a direction
        ``along``, the change of the slope in it."""
        sent = context.broadcast((weights, along))

        def of_block(block: tuple) -> np.ndarray:
            (fold, target, row, index, value), (weights, along) = block, sent.value
            found = []
            for i, left_out in enumerate(folds):
                used = fold != left_out
                margin = _margins(weights[i], row, index, value, len(fold))
                p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                bend = used * p * (1 - p)

                def back(x: np.ndarray, value: np.ndarray) -> np.ndarray:
                    return np.append(np.bincount(index, value * x[row], size), x.sum())

                if along is not None:
                    found.append(back(bend * _margins(along[i], row, index, value, len(fold)), value))
                else:
                    loss = (used * (np.logaddexp(0, margin) - target * margin)).sum()
                    slope = back(used * (p - target), value)
                    found.append(np.concatenate([slope, back(bend, value**2), [loss]]))
            return np.array(found)

        total = blocks.map(of_block).treeReduce(add)
        sent.destroy()
        return total

    def state(weights: np.ndarray):
        slope, curve, loss = np.split(summed(weights), [size + 1, 2 * size + 2], axis=1)
        loss = loss[:, 0] + (penalty * weights**2).sum(axis=1) / 2
        return slope + penalty * weights, curve + penalty + 1e-12, loss

    def dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x * y).sum(axis=1, keepdims=True)

    weights = np.zeros((len(folds), size + 1))
    slope, curve, loss = state(weights)
    for _ in range(MOST_STEPS):
        steep = np.abs(slope).max(axis=1, keepdims=True)
        if steep.max() <= STEEPEST:
            return weights
        step, rest = np.zeros_like(weights), -slope * (steep > STEEPEST)
        enough = dot(rest, rest) * np.minimum(0.01, steep) ** 2
        along = rest / curve
        while (open_fits := dot(rest, rest) > enough).any():
            change = summed(weights, along) + penalty * along
            before = dot(rest, rest / curve)
            length = np.where(open_fits, before / np.where(open_fits, dot(along, change), 1), 0)
            step, rest = step + length * along, rest - length * change
            along = rest / curve + dot(rest, rest / curve) / np.where(before > 0, before, 1) * along
        share = np.ones((len(folds), 1))
        while True:
            slope, curve, reached = state(weights + share * step)
            worse = reached > loss + 1e-9 * np.abs(loss)
            if not worse.any():
                break
            share[worse] /= 2
        weights, loss = weights + share * step, reached
    raise RuntimeError(f"the label models did not converge in {MOST_STEPS} steps")


def cross_validate(
    vectors: DataFrame, labels: DataFrame, pair: tuple[str, str], folds: int = FOLDS
) -> DataFrame:
    """``(doc_id, fold, label, p_second, predicted)`` of every document with a label of ``pair``.

    ``vectors`` are assembled matrix rows, ``labels`` holds ``doc_id`` and ``label``. Each
    fold (``doc_id`` modulo ``folds``) is judged by a logistic regression that was fitted
    to the other ones: the sum of their log losses plus half the sum of squared
    coefficients, the intercept free. If they hold one label only, it is certain; if they
    hold no document, nothing is predicted.
    """
    first, second = pair
    known = labels.filter(F.col("label").isin(first, second)).select("doc_id", "label")
    rows = cut_lineage(
        vectors.join(known, "doc_id").select(
            "doc_id",
            F.pmod("doc_id", F.lit(folds)).cast("int").alias("fold"),
            "label",
            (F.col("label") == second).cast("double").alias("target"),
            "size",
            "indices",
            "values",
        )
    )
    sizes = {
        r["fold"]: (r["n"], r["n_second"], r["size"])
        for r in rows.groupBy("fold")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("n_second"), F.max("size").alias("size"))
        .collect()
    }
    # What is certain without a fit: null if there is no other document.
    certain, fitted = {}, []
    for fold in sorted(sizes):
        n, n_second = (sum(s[i] for f, s in sizes.items() if f != fold) for i in (0, 1))
        if 0 < n_second < n:
            fitted.append(fold)
        else:
            certain[fold] = float(n_second > 0) if n else None
    models = {}
    if fitted:
        blocks = rows.select("fold", "target", "indices", "values").rdd.mapPartitions(_block).persist()
        size = max(s[2] for s in sizes.values())
        models = dict(zip(fitted, _fit_without_folds(blocks, fitted, size)))
        blocks.unpersist()
    sent = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def judged(fold: pd.Series, indices: pd.Series, values: pd.Series) -> pd.Series:
        pairs = zip(fold, indices, values)
        margins = [v @ sent.value[f][i] + sent.value[f][-1] if f in sent.value else 0.0 for f, i, v in pairs]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -500, 500))))

    p_second = judged("fold", "indices", "values")
    for fold, p in certain.items():
        p_second = F.when(F.col("fold") == fold, F.lit(p).cast("double")).otherwise(p_second)
    found = rows.select("doc_id", "fold", "label", p_second.alias("p_second"))
    guess = F.when(F.col("p_second") > 0.5, second).when(F.col("p_second").isNotNull(), first)
    return found.withColumn("predicted", guess)


def prediction_report(predictions: DataFrame, positive: str) -> DataFrame:
    """One row with the confusion counts, precision, recall, F1 and accuracy of predictions."""
    said, true = F.col("predicted") == positive, F.col("label") == positive
    counts = predictions.filter("predicted IS NOT NULL").agg(
        F.count_if(said & true).alias("tp"),
        F.count_if(said & ~true).alias("fp"),
        F.count_if(~said & true).alias("fn"),
        F.count_if(~said & ~true).alias("tn"),
    )
    c = [F.col(x) for x in ("tp", "fp", "fn", "tn")]
    return counts.select(*c, *confusion_scores(*c))
