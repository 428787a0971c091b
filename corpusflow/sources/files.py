"""Text files as rows: listing, decoding and reading folders.

A delivered file is a row ``(file_id, folder, filename, content, ...)``.
The same shape comes from the stored ``transcript_files`` table or from a
folder scan with Spark's ``binaryFile`` source.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.html import decode_utf8_ignoring_errors
from corpusflow.functions.text import decode_utf8, normalize_line_ends


def glob_to_regex(glob: str) -> str:
    """A file-name glob as an anchored Java regex; '*' and '?' never cross '/'."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return r"\A" + "".join(out) + r"\z"


def matches_glob(filename: Column, glob: str = "*.txt") -> Column:
    """Case-sensitive glob match on the name inside its folder, not recursive."""
    return filename.rlike(glob_to_regex(glob)) & ~filename.contains("/")


def distinct_files(files: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per delivery id; exact repeats collapse map-side first.

    The result is hash-partitioned by ``key``, which later per-file steps
    (line windows, re-assembly, joins by id) reuse without another exchange.
    """
    return files.dropDuplicates([key])


def list_text_files(files: DataFrame, glob: str = "*.txt") -> DataFrame:
    """Distinct files whose name matches ``glob`` directly inside their folder."""
    return distinct_files(files.filter(matches_glob(F.col("filename"), glob)))


def decode_documents(files: DataFrame, on_error: str = "skip") -> DataFrame:
    """Adds ``text``: UTF-8 decoded content with LF line ends, BOM kept.

    ``skip`` drops files that are not valid UTF-8; ``ignore`` keeps them and
    drops only their malformed bytes. The result has no ``content`` column.
    """
    if on_error == "skip":
        decoded = files.withColumn("text", decode_utf8(F.col("content"))).filter(
            F.col("text").isNotNull()
        )
    elif on_error == "ignore":
        decoded = files.withColumn(
            "text", normalize_line_ends(decode_utf8_ignoring_errors(F.col("content")))
        )
    else:
        raise ValueError(f"on_error must be 'skip' or 'ignore', not {on_error!r}")
    return decoded.drop("content")


def decoded_text_files(files: DataFrame, glob: str = "*.txt") -> DataFrame:
    """Listed, distinct and validly decoded files, keyed by ``doc_id = file_id``."""
    return decode_documents(list_text_files(files, glob)).withColumn(
        "doc_id", F.col("file_id")
    )


def scan_text_folder(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """One row per file directly inside ``path`` whose name matches ``glob``.

    Columns ``path, folder, filename, content, size_bytes, modified``. Spark's
    file sources skip names starting with '_' or '.'.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(path)
    )
    name = F.regexp_extract(F.col("path"), r"([^/]*)\z", 1)
    folder = F.regexp_extract(F.col("path"), r"\A(.*)/[^/]*\z", 1)
    return raw.select(
        "path",
        folder.alias("folder"),
        name.alias("filename"),
        "content",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )
