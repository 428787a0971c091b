"""Shared inputs of the stored-table jobs, and their SQL equivalents.

Every job takes ``(spark, tables_dir)`` and reads the Parquet tables under
``tables_dir``. The SQL constants restate a job's result for DuckDB over the
same tables (registered as views under the table names); the test-suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.sources.files import decode_documents, list_text_files
from corpusflow.sources.tables import TRANSCRIPT_FILES, read_table

# Folder rules of the raw deliveries.
US_RAW_PREFIX = "us_raw/"
US_ARCHIVE_FOLDER = "archive/us_raw"
UK_PLAIN_PREFIX = "uk_plain/"
INCOMING_PREFIX = "incoming/"


def is_us_raw(folder: Column) -> Column:
    return folder.startswith(US_RAW_PREFIX) | (folder == US_ARCHIVE_FOLDER)


def is_uk_plain(folder: Column) -> Column:
    return folder.startswith(UK_PLAIN_PREFIX)


def is_incoming(folder: Column) -> Column:
    return folder.startswith(INCOMING_PREFIX)


def transcript_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRANSCRIPT_FILES)


def listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``*.txt`` deliveries directly inside their folder."""
    return list_text_files(transcript_files(spark, tables_dir))


def decoded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed deliveries that are valid UTF-8, decoded, ``doc_id = file_id``."""
    return decode_documents(listed_files(spark, tables_dir)).withColumn(
        "doc_id", F.col("file_id")
    )


# DuckDB restatement of ``decoded_files``.
DECODED_FILES_SQL = r"""
decoded AS (
    SELECT file_id, file_id AS doc_id, folder, filename, ingested_at,
           regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS text
    FROM (SELECT DISTINCT * FROM transcript_files)
    WHERE filename LIKE '%.txt' AND NOT contains(filename, '/')
      AND try(decode(content)) IS NOT NULL
)"""

# White space as the text rules define it, in DuckDB (RE2) syntax.
WS_SQL = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
