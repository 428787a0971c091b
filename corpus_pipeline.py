"""The training-data pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.llm import exact_dedup, jobs, mixing, near_dedup, packing, toxicity
from corpusflow.llm.common import LABELS
from corpusflow.session import work_dir
from corpusflow.sources.tables import read_table


# Documents that are at least so similar, in percent, count as near-duplicates.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, LABELS))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, min_percent=NEAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target sizes."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the token stream of all documents into training sequences."""
    return packing.pack_sequences(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; every result is written to the shared folder."""
    docs = jobs.documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
