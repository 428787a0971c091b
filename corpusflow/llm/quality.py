"""Document quality by co-training two views.

One classifier sees only what a text says (its words and characters), the
other only the page around it (source, language, size and line layout). Both
start from the labelled documents; in each round either labels the unlabelled
documents it is surest about for the other. Their calibrated scores are then
combined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from corpusflow.llm.common import short_batches
from corpusflow.llm.linear import fit_logistic, sigmoid
from corpusflow.session import work_dir

WORD_BUCKETS = 128
SOURCE_BUCKETS = 16
LANG_BUCKETS = 8

# Labelled documents read for training, chosen by a hash of the id.
LABELLED_DOCS = 8_000
ROUNDS = 5
# Share of documents that either view labels for the other, more with every round.
SURE_SHARE = 0.05
# Groups in which the sums of all tasks are added up before the last addition.
SUM_GROUPS = 32

_SYMBOLS = set("#*$%&|<>{}[]\\^~=+_@")


def _bucket(value: str, n: int) -> int:
    return zlib.crc32(value.encode("utf-8", "surrogatepass")) % n


def text_view(text: str) -> np.ndarray:
    """Features of the words: hashed word shares, and shares of symbols, capitals,
    digits, repeated and most frequent words."""
    out = np.zeros(WORD_BUCKETS + 8)
    words = text.split()
    if not words:
        return out
    counts, chars = Counter(words), Counter(text)
    for word, n in counts.items():
        out[_bucket(word.lower(), WORD_BUCKETS)] += n
    n_chars = len(text)
    out[:WORD_BUCKETS] = np.sqrt(out[:WORD_BUCKETS] / len(words))
    out[WORD_BUCKETS:] = [
        sum(n for c, n in chars.items() if c in _SYMBOLS) / n_chars * 5,
        sum(n for c, n in chars.items() if c.isupper()) / n_chars * 2,
        sum(n for c, n in chars.items() if c.isdigit()) / n_chars * 5,
        chars["!"] / n_chars * 5,
        len(counts) / len(words),
        max(counts.values()) / len(words),
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        min(n_chars / len(words), 40) / 10,
    ]
    return out


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Features of the page: source, language, size and how its lines are laid out."""
    out = np.zeros(SOURCE_BUCKETS + LANG_BUCKETS + 7)
    out[_bucket("\0" if source is None else source, SOURCE_BUCKETS)] = 1
    out[SOURCE_BUCKETS + _bucket("\0" if lang is None else lang, LANG_BUCKETS)] = 1
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    if lines:
        sizes = np.array([len(line) for line in lines])
        out[-7:] = [
            np.log1p(len(text)) / 5,
            np.log1p(len(lines)) / 3,
            np.log1p(sizes.mean()) / 5,
            (sizes < 30).mean(),
            len(set(lines)) / len(lines),
            sum(line[-1] in ".!?" for line in lines) / len(lines),
            sum(line.count("|") > 2 for line in lines) / len(lines),
        ]
    return out


@F.pandas_udf(StructType().add("said", BinaryType()).add("page", BinaryType()))
def _stored_views(
    batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
) -> Iterator[pd.DataFrame]:
    for texts, sources, langs in batches:
        known = ["" if text is None else text for text in texts]
        pages = [page_view(*page) for page in zip(known, sources, langs)]
        yield pd.DataFrame(
            {
                "said": [text_view(text).astype(np.float32).tobytes() for text in known],
                "page": [page.astype(np.float32).tobytes() for page in pages],
            }
        )


def _features(column: pd.Series) -> np.ndarray:
    """Stored feature rows as a matrix with a last column of ones."""
    x = np.frombuffer(b"".join(column), np.float32).reshape(len(column), -1)
    return np.column_stack([x.astype(float), np.ones(len(x))])


def _added(parts: pd.DataFrame) -> list[np.ndarray]:
    return [np.sum([np.frombuffer(x) for x in parts[name]], axis=0) for name in ("to_said", "to_page")]


def exchanged_labels(
    views: DataFrame, models: list[np.ndarray], limits: list[tuple[float, float]]
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """What the surest labels of either view tell the other one, over all documents.

    ``views`` has the stored feature rows ``said`` and ``page``. A view calls a document
    bad up to the first of its ``limits`` and good from the second. For the other view's
    logistic loss on these labels the result holds their number and the slope and
    curvature of a parabola that touches the loss at its present weights and lies
    nowhere below it.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(1 + len(w) + len(w) ** 2) for w in models]
        for batch in batches:
            seen = [_features(batch[name]) for name in ("said", "page")]
            values = [x @ w for x, w in zip(seen, models)]
            for view, other in ((0, 1), (1, 0)):
                low, high = limits[view]
                good = values[view] >= high
                sure = good | (values[view] <= low)
                x, value = seen[other][sure], values[other][sure]
                p = sigmoid(value)
                near = np.abs(value) < 1e-6
                bend = np.where(near, 0.25, (p - 0.5) / np.where(near, 1.0, value))
                slope = x.T @ (p - good[sure])
                curve = (x * bend[:, None]).T @ x
                totals[other] += np.concatenate([[len(x)], slope, curve.ravel()])
        yield pd.DataFrame({"to_said": [totals[0].tobytes()], "to_page": [totals[1].tobytes()]})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        said, page = _added(parts)
        return pd.DataFrame({"to_said": [said.tobytes()], "to_page": [page.tobytes()]})

    schema = "to_said binary, to_page binary"
    parts = (
        views.select("said", "page")
        .mapInPandas(sums, schema)
        .withColumn("sum_group", F.spark_partition_id() % SUM_GROUPS)
        .groupBy("sum_group")
        .applyInPandas(added, schema)
        .toPandas()
    )
    if parts.empty:
        return [(0.0, np.zeros(len(w)), np.zeros((len(w), len(w)))) for w in models]
    return [
        (total[0], total[1 : 1 + len(w)], total[1 + len(w) :].reshape(len(w), len(w)))
        for total, w in zip(_added(parts), models)
    ]


def co_train(labelled: list[np.ndarray], y: np.ndarray, unlabelled: DataFrame) -> list[np.ndarray]:
    """Weights of one logistic model per view after exchanging pseudo-labels.

    In each round a view labels, among all unlabelled documents, those it is surer about
    than about all but a small share of the labelled ones. The other view is then fitted
    to the true labels and to these; together they weigh as much as that share of the
    true labels, however many documents there are.
    """
    models = [fit_logistic(x, y) for x in labelled]
    for number in range(1, ROUNDS + 1):
        share = SURE_SHARE * number
        values = [x @ w[:-1] + w[-1] for x, w in zip(labelled, models)]
        limits = [
            (np.quantile(v, share * (1 - y.mean())), np.quantile(v, 1 - share * y.mean()))
            for v in values
        ]
        told = exchanged_labels(unlabelled, models, limits)
        for view, (n, slope, curve) in enumerate(told):
            if n:
                scale = share * len(y) / n
                models[view] = fit_logistic(
                    labelled[view], y, beside=(models[view], scale * slope, scale * curve)
                )
    return models


def _with_views(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, said, page, quality)`` of every row, written once; ``quality`` is null
    for all but the chosen labelled documents."""
    chosen = (
        labels.filter("quality IS NOT NULL")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(LABELLED_DOCS)
    )
    folder = work_dir(docs.sparkSession, "quality-views")
    (
        docs.select("doc_id", _stored_views("text", "source", "lang").alias("views"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"), "left")
        .select("doc_id", "views.*", "quality")
        .write.parquet(folder)
    )
    return docs.sparkSession.read.parquet(folder)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each document is of good quality.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad), of which at most
    ``LABELLED_DOCS`` are used; all other documents take part in the exchange
    of pseudo-labels. Returns ``(doc_id, text_score, page_score, score)``, one
    row per row of ``docs``, read whole; equal rows have equal scores. Null
    text counts as empty, a null source or language as one of its own. A
    document labelled twice counts as good if one label says so. If the labels
    hold fewer than two classes all scores are 0.5. Other columns are not read;
    an empty table gives an empty result.
    """
    stored = _with_views(short_batches(docs).select("doc_id", "text", "source", "lang"), labels)
    rows = (
        stored.filter("quality IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "said", "page")
        .limit(LABELLED_DOCS)
        .toPandas()
    )
    y = rows["quality"].to_numpy()
    if len(set(y)) < 2:
        names = ("text_score", "page_score", "score")
        return stored.select("doc_id", *[F.lit(0.5).alias(name) for name in names])
    labelled = [_features(rows[name])[:, :-1] for name in ("said", "page")]
    # A fifth of the labels is held back to calibrate and to combine the views,
    # unless that leaves one of the parts with a single class.
    held = np.arange(len(y)) % 5 == 0
    fitted_on = ~held
    if len(set(y[held])) < 2 or len(set(y[fitted_on])) < 2:
        held = fitted_on = np.ones(len(y), bool)
    fitted = co_train(
        [x[fitted_on] for x in labelled], y[fitted_on], stored.filter("quality IS NULL")
    )
    values = [x[held] @ w[:-1] + w[-1] for x, w in zip(labelled, fitted)]
    single = [fit_logistic(v[:, None], y[held], ridge=0.1) for v in values]
    joint = fit_logistic(np.column_stack(values), y[held], ridge=0.1)

    @F.pandas_udf("text_score double, page_score double, score double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            found = [_features(column) @ w for column, w in zip(columns, fitted)]
            text_score, page_score = (sigmoid(v * s[0] + s[1]) for v, s in zip(found, single))
            score = sigmoid(np.column_stack(found) @ joint[:-1] + joint[-1])
            yield pd.DataFrame({"text_score": text_score, "page_score": page_score, "score": score})

    return stored.select("doc_id", scored("said", "page").alias("scores")).select(
        "doc_id", "scores.*"
    )
