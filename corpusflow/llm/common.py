"""Text conventions and join helpers shared by the training-data operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.session import cut_lineage, short_batches

DOCUMENTS = "documents"
LABELS = "labels"
CONVERSATIONS = "conversations"

# White space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Rows up to which an id or lookup table may be copied to every executor.
BROADCAST_ROWS = 500_000


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def without_blanks(text: Column) -> Column:
    """``text`` with every white-space character deleted."""
    return reduce(lambda t, c: F.replace(t, F.lit(c)), BLANKS, text)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where
    ``body`` reads it inside another higher-order function."""
    return F.transform(F.array(value), body)[0]


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` stored and, if it has at most ``max_rows`` rows, marked for
    broadcast; a larger one joins by shuffle.

    Meant for narrow lookup tables (ids and a few numbers), so the row count
    bounds the size.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
