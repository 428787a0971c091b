"""Screening of delivered transcripts before the cleaner sees them.

The cleaner skips files that it can't list or decode and empties those without a
preformatted block, all without notice. Screening says so beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import patterns as P
from corpusflow.functions.text import decode_utf8, is_blank
from corpusflow.operators.speeches import SPEECH_HEADER, without_byte_order_mark
from corpusflow.sources.files import matches_glob


def screen_files(files: DataFrame) -> DataFrame:
    """``files`` with ``n_speeches``, ``n_blocks`` and ``reason``.

    ``reason`` is the first fault of a file, null if it has none: ``name`` (not a text
    file directly in its folder), ``encoding`` (not valid UTF-8), ``blank``, ``no block``,
    or ``lost block`` (fewer blocks than speeches, so cleaning loses some). Files that
    can't be listed or decoded have no counts.
    """
    text = F.when(matches_glob(F.col("filename")), decode_utf8(F.col("content")))
    read = files.withColumn("_text", without_byte_order_mark(text))
    counted = read.withColumns(
        {
            "n_speeches": F.regexp_count("_text", F.lit(SPEECH_HEADER)),
            "n_blocks": F.regexp_count("_text", F.lit(P.PRE_BLOCK)),
        }
    )
    reason = (
        F.when(~matches_glob(F.col("filename")), "name")
        .when(F.col("_text").isNull(), "encoding")
        .when(is_blank(F.col("_text")), "blank")
        .when(F.col("n_blocks") == 0, "no block")
        .when(F.col("n_blocks") < F.col("n_speeches"), "lost block")
    )
    return counted.withColumn("reason", reason).drop("_text")


def write_screened(screened: DataFrame, folder: str) -> None:
    """Writes good files to one table and the others to a quarantine, in one pass."""
    place = F.when(F.col("reason").isNull(), "good").otherwise("quarantine")
    screened.withColumn("place", place).write.partitionBy("place").parquet(folder)


def read_screened(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """The files that ``write_screened`` put in ``place`` ('good' or 'quarantine'), or all."""
    rows = spark.read.parquet(folder)
    return (rows if place is None else rows.filter(F.col("place") == place)).drop("place")
