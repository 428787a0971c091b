"""Sinks and stores: text folders, the metadata CSV, the matrix and label
stores, the vocabulary file and the statistics CSV.

Every writer takes an explicit target path and every reader returns a
DataFrame, so stages hand data to each other through shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType, StringType

from corpusflow.sources import storage

# CSV options that keep text byte for byte: quote with '"', escape quotes by
# doubling, keep leading and trailing white space, allow multi-line values.
# The writer quotes an empty string, so it reads back as '' and not null.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    # Only a field that is exactly NUL reads as null, so '' stays ''.
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}

# Files whose text a task holds at a time.
FILES_HELD = 100


def _options(io, options):
    for key, value in options.items():
        io = io.option(key, value)
    return io


def write_text_folder(docs: DataFrame, path: str, name_col: str = "filename",
                      text_col: str = "text") -> None:
    """One UTF-8 file per row under ``path``, named by ``name_col``.

    Spark's text writer cannot choose file names, so tasks write the files themselves,
    to whatever storage ``path`` names. A repeated task replaces its files by equal
    ones. ``docs`` must hold one row per name (see ``latest_per_name``).
    """

    def write_partition(rows):
        for row in rows:
            storage.write_file(f"{path}/{row[name_col]}", row[text_col].encode("utf-8"))

    storage.make_folder(path)
    docs.select(name_col, text_col).foreachPartition(write_partition)


def with_texts(names: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    """The files in ``path`` that batches of ``filename`` name, with their text."""
    for batch in names:
        for start in range(0, len(batch), FILES_HELD):
            part = batch.iloc[start : start + FILES_HELD]
            texts = [
                storage.read_file(f"{path}/{name}").to_pybytes().decode("utf-8")
                for name in part["filename"]
            ]
            yield part.assign(text=texts)


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(filename, text)`` for every file directly in ``path``, byte-exact.

    Spark's file sources skip empty files and names starting with '_' or '.', so only
    the names are listed here, and tasks read the files.
    """
    names = [
        info.base_name for info in storage.list_folder(path)
        if info.is_file and not info.base_name.endswith(".part")
    ]
    listing = spark.createDataFrame([(n,) for n in names], "filename string")
    n_parts = max(1, min(len(names) // 256 + 1, spark.sparkContext.defaultParallelism * 4))

    return listing.repartition(n_parts).mapInPandas(
        lambda batches: with_texts(batches, path), "filename string, text string"
    )


def write_metadata_csv(docs: DataFrame, path: str) -> None:
    """CSV with header ``text,country,filename,row_index``; text kept whole."""
    _options(
        docs.select("text", "country", "filename", "row_index").write.mode("errorifexists"),
        CSV_WRITE_OPTIONS,
    ).csv(path)


METADATA_SCHEMA = StructType(
    [
        StructField("text", StringType()),
        StructField("country", StringType()),
        StructField("filename", StringType()),
        StructField("row_index", LongType()),
    ]
)


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    return _options(spark.read.schema(METADATA_SCHEMA), CSV_READ_OPTIONS).csv(path)


def save_matrix(cells: DataFrame, n_rows: int, n_cols: int, path: str) -> None:
    """Cells as Parquet under ``path/cells`` and the shape as a one-row table."""
    spark = cells.sparkSession
    cells.select("doc_id", "term_id", "weight").write.mode("errorifexists").parquet(
        f"{path}/cells"
    )
    spark.createDataFrame([(int(n_rows), int(n_cols))], "n_rows long, n_cols long").coalesce(
        1
    ).write.mode("errorifexists").parquet(f"{path}/shape")


def load_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(cells, shape)`` as written by ``save_matrix``."""
    return spark.read.parquet(f"{path}/cells"), spark.read.parquet(f"{path}/shape")


def save_labels(labels: DataFrame, path: str, key: str = "doc_id") -> None:
    labels.select(key, "label", "label_id").write.mode("errorifexists").parquet(path)


def load_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """One term per line in ``term_id`` order, as a single text file.

    The range sort keeps line order across part files; one output file is
    what readers of a vocabulary expect, so the sorted rows are coalesced
    into one writer (its size is bounded by the vocabulary cap).
    """
    vocab.orderBy("term_id").select("term").coalesce(1).write.mode("errorifexists").text(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, term)`` with line numbers in file order from 0."""
    lines = spark.read.text(path).select(F.col("value").alias("term"))
    indexed = lines.rdd.zipWithIndex().map(lambda p: (p[1], p[0][0]))
    return spark.createDataFrame(indexed, "line_no long, term string")


STATS_SCHEMA = (
    "matrix_name string, num_documents long, num_features long, sparsity double, "
    "non_zero_elements long"
)


def write_stats_csv(stats: DataFrame, path: str) -> None:
    _options(stats.coalesce(1).write.mode("errorifexists"), CSV_WRITE_OPTIONS).csv(path)


def read_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    return _options(spark.read.schema(STATS_SCHEMA), CSV_READ_OPTIONS).csv(path)


def latest_per_name(docs: DataFrame, name_col: str = "filename") -> DataFrame:
    """The row with the greatest ``ingested_at`` (ties: greater ``file_id``) per name."""
    best = docs.groupBy(name_col).agg(
        F.max(F.struct("ingested_at", "file_id")).alias("_best")
    )
    return docs.join(
        best.select(name_col, F.col("_best.file_id").alias("file_id")), [name_col, "file_id"]
    )

