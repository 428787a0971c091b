"""Scan, decode and store jobs over the stored tables.

Each store job writes to a new folder under the shared checkpoint folder
(never over an input) and returns what it reads back, so a run checks its
own round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import corpus as P
from corpusflow.plans import matrix as M
from corpusflow.plans.common import DECODED_FILES_SQL, listed_files
from corpusflow.session import short_batches, work_dir
from corpusflow.sources import stores as ST
from corpusflow.sources.files import decode_documents
from corpusflow.sources.tables import BASE_CORPUS, VOCABULARY, read_table
from corpusflow.operators import weighting as W


def scan_text_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``*.txt`` deliveries directly in their folder, bytes as stored."""
    return listed_files(spark, tables_dir).select(
        "file_id", "folder", "filename", "content", "size_bytes"
    )


def decode_documents_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files decoded as UTF-8 with LF line ends; invalid files dropped."""
    return decode_documents(listed_files(spark, tables_dir), "skip").select(
        "file_id", "folder", "filename", "text"
    )


def decode_documents_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files decoded as UTF-8 with LF line ends; only bad bytes dropped."""
    return decode_documents(short_batches(listed_files(spark, tables_dir)), "ignore").select(
        "file_id", "folder", "filename", "text"
    )


def write_text_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``*.txt`` deliveries written one file per name (latest delivery
    wins) into a new folder, then read back."""
    docs = decode_documents(listed_files(spark, tables_dir), "skip")
    target = work_dir(spark, "text-folder")
    ST.write_text_folder(ST.latest_per_name(docs), target)
    return ST.read_text_folder(spark, target)


def write_metadata_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled base corpus written as a metadata CSV and read back."""
    base = P.label_from_prefix(read_table(spark, tables_dir, BASE_CORPUS), label_col="country")
    indexed = P.assign_row_index(base, ["filename", "doc_id"])
    target = work_dir(spark, "metadata-csv")
    ST.write_metadata_csv(indexed, target)
    return ST.read_metadata_csv(spark, target)


def matrix_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved matrix stored with its shape and loaded back."""
    target = work_dir(spark, "matrix-store")
    cells = read_table(spark, tables_dir, "term_weights").select("doc_id", "term_id", "weight")
    ST.save_matrix(
        cells.dropDuplicates(["doc_id", "term_id"]),
        M.matrix_docs(spark, tables_dir).count(),
        M.n_features(spark, tables_dir),
        target,
    )
    loaded, shape = ST.load_matrix(spark, target)
    return loaded.crossJoin(F.broadcast(shape))


def label_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String and 0/1 labels of the matrix rows stored by doc_id and loaded back."""
    target = work_dir(spark, "label-store")
    ST.save_labels(M.truth(spark, tables_dir), target)
    return ST.load_labels(spark, target).select("doc_id", "label", "label_id")


def write_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary written one term per line in id order and read back."""
    target = work_dir(spark, "vocabulary")
    ST.write_vocabulary(read_table(spark, tables_dir, VOCABULARY), target)
    return ST.read_vocabulary(spark, target)


def write_stats_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the saved matrix written as a one-row CSV and read back."""
    cells = M.matrix_cells(spark, tables_dir)
    stats = W.matrix_stats(
        cells, M.matrix_docs(spark, tables_dir).count(), M.n_features(spark, tables_dir), "bm25"
    )
    target = work_dir(spark, "stats-csv")
    ST.write_stats_csv(stats, target)
    return ST.read_stats_csv(spark, target)



# --- DuckDB restatements ------------------------------------------------------

_LISTED_SQL = """
SELECT DISTINCT file_id, folder, filename, content, size_bytes, ingested_at
FROM transcript_files
WHERE filename LIKE '%.txt' AND NOT contains(filename, '/')"""

SCAN_TEXT_FOLDER_SQL = f"""
SELECT file_id, folder, filename, content, size_bytes FROM ({_LISTED_SQL})"""

DECODE_DOCUMENTS_SKIP_SQL = (
    "WITH" + DECODED_FILES_SQL + "\nSELECT file_id, folder, filename, text FROM decoded"
)

WRITE_TEXT_FOLDER_SQL = (
    "WITH"
    + DECODED_FILES_SQL
    + """
SELECT filename, text FROM (
    SELECT filename, text,
           row_number() OVER (PARTITION BY filename ORDER BY ingested_at DESC, file_id DESC) AS rn
    FROM decoded
) WHERE rn = 1"""
)

WRITE_METADATA_SQL = """
SELECT text, CASE WHEN starts_with(filename, 'UK_') THEN 'UK' ELSE 'US' END AS country, filename,
       CAST(row_number() OVER (ORDER BY filename, doc_id) - 1 AS BIGINT) AS row_index
FROM base_corpus
WHERE starts_with(filename, 'UK_') OR starts_with(filename, 'US_')"""

MATRIX_STORE_SQL = """
SELECT DISTINCT doc_id, term_id, weight,
       CAST((SELECT count(*) FROM matrix_docs) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM vocabulary) AS BIGINT) AS n_cols
FROM term_weights"""

LABEL_STORE_SQL = """
SELECT doc_id, label,
       CAST(CASE WHEN label = 'UK' THEN 0 WHEN label = 'US' THEN 1 END AS INTEGER) AS label_id
FROM matrix_docs"""

WRITE_VOCABULARY_SQL = "SELECT CAST(term_id AS BIGINT) AS line_no, term FROM vocabulary"

WRITE_STATS_SQL = """
WITH c AS (SELECT count(*) AS nnz FROM (SELECT DISTINCT doc_id, term_id FROM term_weights WHERE weight <> 0)),
d AS (SELECT count(*) AS n FROM matrix_docs),
v AS (SELECT count(*) AS f FROM vocabulary)
SELECT 'bm25' AS matrix_name, CAST(d.n AS BIGINT) AS num_documents, CAST(v.f AS BIGINT) AS num_features,
       100.0 * (1 - c.nnz / (d.n * v.f)) AS sparsity, CAST(c.nnz AS BIGINT) AS non_zero_elements
FROM c, d, v"""
