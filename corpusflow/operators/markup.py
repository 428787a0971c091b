"""Markup normalisation: first block, tags out, entities decoded, spacing.

A second, independent cleaner for marked-up text (transcripts or web
pages). All steps are projections, so the whole chain runs in one stage
without an exchange. Only entity decoding leaves the JVM, and only for
values holding an '&'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from corpusflow.functions import text as T
from corpusflow.functions.html import unescape_entities as _unescape


def extract_first_pre(text: Column) -> Column:
    return T.extract_first_pre(text)


def strip_tags(text: Column) -> Column:
    return T.strip_tags(text)


def unescape_entities(text: Column) -> Column:
    return _unescape(text)


def space_punctuation(text: Column) -> Column:
    return T.space_punctuation(text)


def collapse_whitespace(text: Column) -> Column:
    return T.collapse_whitespace(text)


def normalize_markup_text(text: Column) -> Column:
    """The five steps in order as one expression."""
    out = extract_first_pre(text)
    out = strip_tags(out)
    out = unescape_entities(out)
    out = space_punctuation(out)
    return collapse_whitespace(out)


def normalize_markup(docs: DataFrame, text_col: str = "text", out_col: str = "text") -> DataFrame:
    """Replaces ``text_col`` by its normalised form (null stays null)."""
    return docs.withColumn(out_col, normalize_markup_text(docs[text_col]))
