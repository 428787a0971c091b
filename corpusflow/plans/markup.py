"""Markup normalisation jobs over stored deliveries and web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import markup as H
from corpusflow.plans.common import DECODED_FILES_SQL, decoded_files
from corpusflow.session import short_batches
from corpusflow.sources.tables import PAGES, read_table


def _rewrite(spark: SparkSession, tables_dir: str, step) -> DataFrame:
    docs = short_batches(decoded_files(spark, tables_dir))
    return docs.select("doc_id", step(F.col("text")).alias("text"))


def extract_first_pre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, H.extract_first_pre)


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, H.strip_tags)


def unescape_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, H.unescape_entities)


def space_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, H.space_punctuation)


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, H.collapse_whitespace)


def normalize_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rewrite(spark, tables_dir, H.normalize_markup_text)


def normalize_pages_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same normalisation over raw web pages."""
    pages = short_batches(read_table(spark, tables_dir, PAGES))
    return pages.select("page_id", H.normalize_markup_text(F.col("html")).alias("text"))


_WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

EXTRACT_FIRST_PRE_SQL = (
    "WITH"
    + DECODED_FILES_SQL
    + r"""
SELECT doc_id,
       CASE WHEN regexp_matches(text, '(?is)<pre>(.*?)</pre>')
            THEN regexp_extract(text, '(?is)<pre>(.*?)</pre>', 1) ELSE text END AS text
FROM decoded"""
)

STRIP_TAGS_SQL = (
    "WITH"
    + DECODED_FILES_SQL
    + r"""
SELECT doc_id, regexp_replace(text, '<[^\n]*?>', ' ', 'g') AS text FROM decoded"""
)

SPACE_PUNCTUATION_SQL = (
    "WITH"
    + DECODED_FILES_SQL
    + r"""
SELECT doc_id, regexp_replace(text, '([^A-Za-z0-9])', ' \1 ', 'g') AS text FROM decoded"""
)

COLLAPSE_WHITESPACE_SQL = (
    "WITH"
    + DECODED_FILES_SQL
    + f"""
SELECT doc_id, regexp_replace(text, '{_WS}+', ' ', 'g') AS text FROM decoded"""
)
