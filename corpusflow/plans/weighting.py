"""Term-weighting jobs: the base corpus to a BM25 matrix, and reweighting
of the saved matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS
from corpusflow.operators import corpus as P
from corpusflow.operators import weighting as W
from corpusflow.sources.tables import (
    BASE_CORPUS,
    MATRIX_DOCS,
    TERM_WEIGHTS,
    VOCABULARY,
    read_table,
)

MIN_DF = 5
MAX_DF = 0.95
MAX_FEATURES = 20000


def weighting_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base documents named ``UK_``/``US_`` with some non-blank text."""
    base = read_table(spark, tables_dir, BASE_CORPUS)
    return P.drop_blank_documents(P.label_from_prefix(base))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.remove_stopwords(W.tokenize(weighting_corpus(spark, tables_dir)))


def _count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_count_rows(_tokens(spark, tables_dir)).checkpoint()


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokenize(weighting_corpus(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_counts(W.term_count_rows(_tokens(spark, tables_dir)))


def term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_stats(term_counts(spark, tables_dir))


def prune_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _count_rows(spark, tables_dir)
    n_docs = rows.count()
    pruned = W.prune_vocabulary(W.term_stats(W.term_counts(rows)), n_docs, MIN_DF, MAX_DF)
    if pruned.isEmpty():
        raise ValueError("no term survives the document-frequency bounds")
    return pruned


def cap_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.cap_vocabulary(prune_vocabulary(spark, tables_dir), MAX_FEATURES)


def _vocab(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int]:
    rows = _count_rows(spark, tables_dir)
    n_docs = rows.count()
    vocab = W.build_vocabulary(rows, n_docs, MIN_DF, MAX_DF, MAX_FEATURES)
    return rows, vocab, n_docs


def index_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vocab(spark, tables_dir)[1].select("term_id", "term", "df", "cf")


def smooth_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vocab(spark, tables_dir)[1].select("term_id", "term", "df", "cf", "idf")


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, vocab, _ = _vocab(spark, tables_dir)
    return W.tfidf_weights(W.term_counts(rows), vocab).select("doc_id", "term_id", "weight")


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, vocab, _ = _vocab(spark, tables_dir)
    cells = W.tfidf_weights(W.term_counts(rows), vocab)
    return W.document_lengths(cells, rows)


def bm25_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 with raw term counts as the saturated value."""
    rows, vocab, n_docs = _vocab(spark, tables_dir)
    cells = W.term_counts(rows).join(
        F.broadcast(vocab.select("term", "term_id", "idf")), "term"
    )
    return W.bm25_weights(cells, n_docs, value_col="tf")


def _saved_matrix(spark: SparkSession, tables_dir: str):
    cells = read_table(spark, tables_dir, TERM_WEIGHTS).select("doc_id", "term_id", "weight")
    n_docs = read_table(spark, tables_dir, MATRIX_DOCS).count()
    return cells, n_docs


def bm25_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reference BM25 reweighting applied to the saved matrix cells."""
    cells, n_docs = _saved_matrix(spark, tables_dir)
    dfs = cells.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"))
    with_idf = cells.join(dfs.withColumn("idf", W.smooth_idf(F.col("df"), n_docs)), "term_id")
    return W.bm25_weights(with_idf, n_docs)


def matrix_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells, n_docs = _saved_matrix(spark, tables_dir)
    n_features = read_table(spark, tables_dir, VOCABULARY).count()
    return W.matrix_stats(cells, n_docs, n_features, "bm25")


# --- DuckDB restatements ------------------------------------------------------

_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS) + "]"

_CORPUS_SQL = r"""
corpus AS (
    SELECT doc_id, filename, text,
           CASE WHEN starts_with(filename, 'UK_') THEN 'UK' ELSE 'US' END AS label
    FROM base_corpus
    WHERE (starts_with(filename, 'UK_') OR starts_with(filename, 'US_'))
      AND regexp_matches(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
)"""

_VOCAB_SQL = (
    "WITH"
    + _CORPUS_SQL
    + r""",
raw_tokens AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens FROM corpus
),
toks AS (
    SELECT doc_id, list_filter(tokens, lambda t: NOT list_contains("""
    + _STOP_LIST
    + r""", t)) AS tokens
    FROM raw_tokens
),
counts AS (
    SELECT doc_id, term, CAST(count(*) AS BIGINT) AS tf
    FROM (SELECT doc_id, unnest(tokens) AS term FROM toks) GROUP BY doc_id, term
),
n AS (SELECT count(*) AS n FROM corpus),
stats AS (
    SELECT term, CAST(count(*) AS BIGINT) AS df, CAST(sum(tf) AS BIGINT) AS cf
    FROM counts GROUP BY term
),
pruned AS (SELECT term, df, cf FROM stats, n WHERE df >= 5 AND df <= 0.95 * n.n),
capped AS (SELECT term, df, cf FROM pruned ORDER BY cf DESC, term LIMIT 20000),
vocab AS (
    SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, term, df, cf,
           ln((1 + n.n) / (1 + df)) + 1 AS idf
    FROM capped, n
),
tfidf AS (
    SELECT c.doc_id, v.term_id, c.tf, v.idf,
           c.tf * v.idf / sqrt(sum((c.tf * v.idf) * (c.tf * v.idf)) OVER (PARTITION BY c.doc_id)) AS w
    FROM counts c JOIN vocab v USING (term)
)"""
)

TOKENIZE_SQL = (
    "WITH"
    + _CORPUS_SQL
    + r"""
SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens FROM corpus"""
)

REMOVE_STOPWORDS_SQL = _VOCAB_SQL + "\nSELECT doc_id, tokens FROM toks"

TERM_COUNTS_SQL = _VOCAB_SQL + "\nSELECT doc_id, term, tf FROM counts"

TERM_STATS_SQL = _VOCAB_SQL + "\nSELECT term, df, cf FROM stats"

PRUNE_VOCABULARY_SQL = _VOCAB_SQL + "\nSELECT term, df, cf FROM pruned"

CAP_VOCABULARY_SQL = _VOCAB_SQL + "\nSELECT term, df, cf FROM capped"

INDEX_VOCABULARY_SQL = _VOCAB_SQL + "\nSELECT term_id, term, df, cf FROM vocab"

SMOOTH_IDF_SQL = _VOCAB_SQL + "\nSELECT term_id, term, df, cf, idf FROM vocab"

TFIDF_WEIGHTS_SQL = _VOCAB_SQL + "\nSELECT doc_id, term_id, w AS weight FROM tfidf"

DOCUMENT_LENGTHS_SQL = (
    _VOCAB_SQL
    + """
, lengths AS (
    SELECT c.doc_id, coalesce(sum(t.w), 0.0) AS dl
    FROM corpus c LEFT JOIN tfidf t USING (doc_id) GROUP BY c.doc_id
)
SELECT doc_id, dl, avg(dl) OVER () AS avgdl FROM lengths"""
)

BM25_FROM_COUNTS_SQL = (
    _VOCAB_SQL
    + """
, cells AS (SELECT c.doc_id, v.term_id, c.tf, v.idf FROM counts c JOIN vocab v USING (term)),
lengths AS (SELECT doc_id, sum(tf) AS dl FROM cells GROUP BY doc_id),
avg_len AS (SELECT (SELECT sum(tf) FROM cells) / (SELECT n FROM n) AS avgdl)
SELECT c.doc_id, c.term_id,
       c.idf * c.tf * 2.5 / (c.tf + 1.5 * (0.25 + 0.75 * l.dl / a.avgdl)) AS weight
FROM cells c JOIN lengths l USING (doc_id), avg_len a"""
)

BM25_WEIGHTS_SQL = """
WITH n AS (SELECT count(*) AS n FROM matrix_docs),
dfs AS (SELECT term_id, count(*) AS df FROM term_weights GROUP BY term_id),
lengths AS (SELECT doc_id, sum(weight) AS dl FROM term_weights GROUP BY doc_id),
avg_len AS (SELECT (SELECT sum(weight) FROM term_weights) / (SELECT n FROM n) AS avgdl)
SELECT t.doc_id, t.term_id,
       (ln((1 + n.n) / (1 + d.df)) + 1) * t.weight * 2.5
         / (t.weight + 1.5 * (0.25 + 0.75 * l.dl / a.avgdl)) AS weight
FROM term_weights t JOIN dfs d USING (term_id) JOIN lengths l USING (doc_id), avg_len a, n"""

MATRIX_STATS_SQL = """
SELECT 'bm25' AS matrix_name,
       CAST((SELECT count(*) FROM matrix_docs) AS BIGINT) AS num_documents,
       CAST((SELECT count(*) FROM vocabulary) AS BIGINT) AS num_features,
       100.0 * (1 - (SELECT count(*) FROM term_weights WHERE weight <> 0)
               / ((SELECT count(*) FROM matrix_docs) * (SELECT count(*) FROM vocabulary))) AS sparsity,
       CAST((SELECT count(*) FROM term_weights WHERE weight <> 0) AS BIGINT) AS non_zero_elements"""

# The shared corpus, count and vocabulary steps, for SQL restatements of
# whole-matrix jobs.
VOCABULARY_SQL = _VOCAB_SQL
