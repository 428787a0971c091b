"""Term weighting: tokens, counts, a shared vocabulary, TF-IDF and BM25.

Layout: a document's term counts are computed inside its own row (sort the
tokens, count runs), so counting needs no exchange. Corpus statistics are a
partial aggregate by term. The vocabulary is capped, hence broadcast; its
size is bounded by ``max_features``. Normalisation and lengths are windows
by ``doc_id`` over the (compact) matrix cells, the only exchange of cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions import text as T
from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS
from corpusflow.operators.corpus import assign_row_index

# Vocabularies up to this many terms are broadcast to the matrix cells.
BROADCAST_VOCABULARY_LIMIT = 2_000_000


def tokenize(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc_id, tokens)``: lower-cased word tokens in order."""
    return docs.select("doc_id", T.tokenize(F.col(text_col)).alias("tokens"))


def remove_stopwords(tokens: DataFrame, words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Drops stop words from ``tokens``, keeping order and repeats."""
    return tokens.withColumn("tokens", T.remove_stopwords(F.col("tokens"), words))


def term_count_rows(tokens: DataFrame) -> DataFrame:
    """``(doc_id, counts)``: one row per document, its terms and their counts.

    Tokens are exploded and counted per ``(doc_id, term)``; the count is a
    partial aggregate, so repeated tokens collapse map-side before the
    exchange and a very long document costs linear work. Counts are then
    gathered back per document. Every document keeps its row, even with no
    terms, so this table also gives N.
    """
    counted = (
        tokens.select("doc_id", F.explode("tokens").alias("term"))
        .groupBy("doc_id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    per_doc = counted.groupBy("doc_id").agg(
        F.collect_list(F.struct("term", "tf")).alias("_counts")
    )
    empty = F.array().cast("array<struct<term:string,tf:bigint>>")
    return tokens.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("_counts", empty).alias("counts")
    )


def term_counts(count_rows: DataFrame) -> DataFrame:
    """``(doc_id, term, tf)``, one row per document and term it contains."""
    return count_rows.select("doc_id", F.explode("counts").alias("c")).select(
        "doc_id", F.col("c.term").alias("term"), F.col("c.tf").alias("tf")
    )


def term_stats(counts: DataFrame) -> DataFrame:
    """``(term, df, cf)``: document frequency and total count per term."""
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf")
    )


def document_frequency_bounds(n_docs: int, min_df=5, max_df=0.95) -> tuple[float, float]:
    """Counts for the bounds: an int is a count, a float a fraction of N."""
    lo = min_df if isinstance(min_df, int) else min_df * n_docs
    hi = max_df if isinstance(max_df, int) else max_df * n_docs
    if hi < lo:
        raise ValueError(
            f"max_df ({max_df}) keeps fewer documents than min_df ({min_df}) at N={n_docs}"
        )
    return lo, hi


def prune_vocabulary(stats: DataFrame, n_docs: int, min_df=5, max_df=0.95) -> DataFrame:
    """Terms with ``min_df <= df <= max_df``; crossed bounds raise."""
    lo, hi = document_frequency_bounds(n_docs, min_df, max_df)
    return stats.filter((F.col("df") >= F.lit(lo)) & (F.col("df") <= F.lit(hi)))


def cap_vocabulary(stats: DataFrame, max_features: int | None = 20000) -> DataFrame:
    """The ``max_features`` terms of highest total count, ties by term.

    Plans as a per-partition top-k merged in one task, bounded by the cap.
    """
    if max_features is None:
        return stats
    return stats.orderBy(F.desc("cf"), F.asc("term")).limit(max_features)


def index_vocabulary(stats: DataFrame, bounded: bool = True) -> DataFrame:
    """Numbers terms from 0 in code-point order of the term.

    A capped vocabulary is small, so one ordered window is fine; an
    uncapped one takes the distributed row index.
    """
    if bounded:
        ranked = stats.withColumn(
            "term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
        )
    else:
        ranked = assign_row_index(stats, ["term"], name="term_id").withColumn(
            "term_id", F.col("term_id").cast("int")
        )
    return ranked.select("term_id", "term", "df", "cf")


def smooth_idf(df: Column, n_docs: Column | int) -> Column:
    """``ln((1 + N) / (1 + df)) + 1``."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return F.ln((F.lit(1.0) + n) / (F.lit(1.0) + df)) + F.lit(1.0)


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    return vocab.withColumn("idf", smooth_idf(F.col("df"), n_docs))


def _vocabulary_side(vocab: DataFrame, bounded: bool) -> DataFrame:
    return F.broadcast(vocab) if bounded else vocab


def tfidf_weights(counts: DataFrame, vocab: DataFrame, bounded: bool = True) -> DataFrame:
    """``(doc_id, term_id, tf, idf, weight)``: L2-normalised ``tf * idf``.

    Only vocabulary terms count towards the norm. Documents without
    vocabulary terms have no cells.
    """
    cells = counts.join(
        _vocabulary_side(vocab.select("term", "term_id", "idf"), bounded), "term"
    ).withColumn("_x", F.col("tf") * F.col("idf"))
    by_doc = Window.partitionBy("doc_id")
    norm = F.sqrt(F.sum(F.col("_x") * F.col("_x")).over(by_doc))
    return cells.select(
        "doc_id", "term_id", "tf", "idf", (F.col("_x") / norm).alias("weight")
    )


def document_lengths(
    cells: DataFrame, docs: DataFrame, value_col: str = "weight"
) -> DataFrame:
    """``(doc_id, dl, avgdl)`` for every document of ``docs``.

    ``dl`` sums the document's cells (0 without cells); ``avgdl`` is the mean
    over all documents, cells or not.
    """
    lengths = cells.groupBy("doc_id").agg(F.sum(value_col).alias("_dl"))
    everyone = docs.select("doc_id").join(lengths, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("_dl"), F.lit(0.0)).cast("double").alias("dl")
    )
    mean = everyone.agg(F.avg("dl").alias("avgdl"))
    return everyone.crossJoin(F.broadcast(mean))


def bm25_weights(
    cells: DataFrame,
    n_docs: int,
    k1: float = 1.5,
    b: float = 0.75,
    value_col: str = "weight",
) -> DataFrame:
    """BM25 saturation of any non-negative cell value, times the term's IDF.

    ``cells`` holds ``doc_id, term_id, idf`` and ``value_col``;
    ``dl`` is the document's sum of values and ``avgdl`` the total over all
    ``n_docs`` documents divided by ``n_docs``. Same cells in, same cells out.
    """
    by_doc = Window.partitionBy("doc_id")
    with_dl = cells.withColumn("_dl", F.sum(value_col).over(by_doc))
    total = cells.agg(F.sum(value_col).alias("_total"))
    v = F.col(value_col)
    avgdl = F.col("_total") / F.lit(float(n_docs))
    weight = (
        F.col("idf")
        * v
        * F.lit(k1 + 1.0)
        / (v + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / avgdl))
    )
    return with_dl.crossJoin(F.broadcast(total)).select(
        "doc_id", "term_id", weight.alias("weight")
    )


def matrix_stats(
    cells: DataFrame, n_docs: int, n_features: int, name: str = "bm25"
) -> DataFrame:
    """One row: name, shape, non-zero count and sparsity in percent."""
    nnz = cells.agg(F.count_if(F.col("weight") != 0).cast("long").alias("non_zero_elements"))
    size = float(n_docs) * float(n_features)
    sparsity = F.lit(100.0) * (
        F.lit(1.0) - F.try_divide(F.col("non_zero_elements").cast("double"), F.lit(size))
    )
    return nnz.select(
        F.lit(name).alias("matrix_name"),
        F.lit(n_docs).cast("long").alias("num_documents"),
        F.lit(n_features).cast("long").alias("num_features"),
        sparsity.alias("sparsity"),
        "non_zero_elements",
    )


@dataclass
class Bm25Matrix:
    """The result of ``build_bm25``: cells, vocabulary and statistics."""

    weights: DataFrame  # doc_id, term_id, weight
    tfidf: DataFrame  # doc_id, term_id, tf, idf, weight
    vocab: DataFrame  # term_id, term, df, cf, idf
    counts: DataFrame  # doc_id, term, tf
    n_docs: int
    n_features: int
    stats: DataFrame


def build_vocabulary(
    count_rows: DataFrame,
    n_docs: int,
    min_df=5,
    max_df=0.95,
    max_features: int | None = 20000,
) -> DataFrame:
    """Pruned, capped, indexed vocabulary with IDF; empty raises."""
    stats = term_stats(term_counts(count_rows))
    pruned = prune_vocabulary(stats, n_docs, min_df, max_df)
    bounded = max_features is not None and max_features <= BROADCAST_VOCABULARY_LIMIT
    vocab = with_idf(index_vocabulary(cap_vocabulary(pruned, max_features), bounded), n_docs)
    vocab = vocab.checkpoint()
    if vocab.isEmpty():
        raise ValueError("no term survives the document-frequency bounds")
    return vocab


def build_bm25(
    docs: DataFrame,
    text_col: str = "text",
    stopwords=ENGLISH_STOP_WORDS,
    min_df=5,
    max_df=0.95,
    max_features: int | None = 20000,
    k1: float = 1.5,
    b: float = 0.75,
    name: str = "bm25",
) -> Bm25Matrix:
    """Tokens to BM25 cells over one shared vocabulary.

    ``docs`` holds ``doc_id`` and ``text_col``. The per-document term
    counts are checkpointed once and feed the statistics, N and the cells.
    """
    tokens = remove_stopwords(tokenize(docs, text_col), stopwords)
    count_rows = term_count_rows(tokens).checkpoint()
    n_docs = count_rows.count()
    vocab = build_vocabulary(count_rows, n_docs, min_df, max_df, max_features)
    n_features = vocab.count()
    bounded = max_features is not None and max_features <= BROADCAST_VOCABULARY_LIMIT
    counts = term_counts(count_rows)
    tfidf = tfidf_weights(counts, vocab, bounded)
    weights = bm25_weights(tfidf, n_docs, k1, b)
    stats = matrix_stats(weights, n_docs, n_features, name)
    return Bm25Matrix(weights, tfidf, vocab, counts, n_docs, n_features, stats)
