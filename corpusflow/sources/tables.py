"""Access to the corpus tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.session import ensure_checkpoint_dir

# The tables of the corpus store.
TRANSCRIPT_FILES = "transcript_files"
BASE_CORPUS = "base_corpus"
MATRIX_DOCS = "matrix_docs"
TERM_WEIGHTS = "term_weights"
VOCABULARY = "vocabulary"
SPEECH_DOCS = "speech_docs"
SPEECH_WEIGHTS = "speech_weights"
CLUSTER_RUNS = "cluster_runs"
PAGES = "pages"
EMBEDDINGS = "embeddings"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the Parquet scan.

    Jobs over stored tables checkpoint iterative rounds and write their
    outputs under the session's checkpoint folder, so reading a table also
    makes sure that folder is in use.
    """
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(tables_dir, name))
