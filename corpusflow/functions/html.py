"""HTML5 character-reference decoding.

Spark has no built-in for the HTML5 entity table, so this is the one
vectorised Python helper of the text operators: an Arrow-batched pandas UDF
that calls the standard library's decoder on each value.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


_NUMERIC = re.compile(r"&#(?:[xX]([0-9a-fA-F]+)|([0-9]+));?")


def _keep_control(match: re.Match) -> str:
    """The character of a reference to a control character or noncharacter, which
    the standard keeps and ``html.unescape`` drops; other references unchanged."""
    code = int(match[1], 16) if match[1] else int(match[2])
    control = 0 < code < 0x20 and code != 0x0D or code == 0x7F
    nonchar = 0xFDD0 <= code <= 0xFDEF or code <= 0x10FFFF and code & 0xFFFE == 0xFFFE
    return chr(code) if control or nonchar else match[0]


@F.pandas_udf(StringType())
def _unescape(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda t: None if t is None else html.unescape(_NUMERIC.sub(_keep_control, t))
    )


def unescape_entities(text: Column) -> Column:
    """Decodes named and numeric references in one pass ('&amp;lt;' -> '&lt;').

    Only values with an '&' are handed to Python.
    """
    return F.coalesce(_unescape(F.when(text.contains("&"), text)), text)


@F.pandas_udf(StringType())
def _decode_ignoring_errors(content: pd.Series) -> pd.Series:
    return content.map(
        lambda b: None if b is None else bytes(b).decode("utf-8", errors="ignore")
    )


def decode_utf8_ignoring_errors(content: Column) -> Column:
    """UTF-8 decoding that drops malformed bytes.

    Only invalid values are handed to Python; valid ones are cast on the JVM.
    """
    raw = content.cast("string")
    valid = F.is_valid_utf8(raw)
    return F.when(valid, raw).otherwise(_decode_ignoring_errors(F.when(~valid, content)))
