"""Column expressions for decoding, testing and rewriting text.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusflow.functions import patterns as P
from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS


def normalize_line_ends(text: Column) -> Column:
    """CR LF, then every lone CR, becomes LF."""
    return F.regexp_replace(text, P.LINE_END, "\n")


def is_valid_utf8(content: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_utf8(content: Column) -> Column:
    """Decoded text with normalised line ends, or null for invalid bytes.

    A leading byte-order mark is kept as a character.
    """
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), normalize_line_ends(raw))


def is_blank(text: Column) -> Column:
    """True when the text is empty or only Unicode white space."""
    return ~F.coalesce(text, F.lit("")).rlike(P.NON_WS)


def strip_ws(text: Column) -> Column:
    """Removes Unicode white space at both ends."""
    return F.regexp_replace(text, rf"\A{P.WS}+|{P.WS}+\z", "")


def word_count(text: Column) -> Column:
    """Number of white-space separated words."""
    return F.regexp_count(text, F.lit(f"{P.NON_WS}+"))


def tokenize(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(text), F.lit(P.TOKEN), 0)


def remove_stopwords(tokens: Column, words=ENGLISH_STOP_WORDS) -> Column:
    """Drops stop words, keeping order and repeats of every other token."""
    return F.filter(tokens, lambda t: ~t.isin(*words))


def starts_with_prefix(name: Column, prefix: str) -> Column:
    """Case-sensitive prefix test."""
    return name.startswith(prefix)


# --- transcript line rules -------------------------------------------------


def has_bracket_span(line: Column) -> Column:
    """A '[' with a ']' somewhere after it on the line."""
    opening = F.instr(line, "[")
    return (opening > 0) & (F.position(F.lit("]"), line, opening + 1) > 0)


def is_separator_line(line: Column) -> Column:
    """Stripped line of three or more '_' or '='."""
    return line.rlike(P.SEPARATOR_LINE)


def has_boilerplate(line: Column, phrases=P.BOILERPLATE_PHRASES) -> Column:
    """Line holds any boilerplate phrase, case-sensitively."""
    test = F.lit(False)
    for phrase in phrases:
        test = test | line.contains(phrase)
    return test


def is_date_line(line: Column) -> Column:
    """Stripped line is a written weekday date."""
    return line.rlike(P.DATE_LINE)


def is_heading(line: Column, min_letters: int = 6) -> Column:
    """At least ``min_letters`` ASCII letters, none of them lower case."""
    letters = F.length(F.regexp_replace(line, "[^A-Za-z]", ""))
    return (letters >= min_letters) & ~line.rlike("[a-z]")


# --- block rewrites ----------------------------------------------------------


def delete_apostrophe_entity(text: Column) -> Column:
    """Deletes '&#x27;' rather than decoding it, so possessives fuse."""
    return F.replace(text, F.lit("&#x27;"), F.lit(""))


def strip_speaker_prefix(text: Column) -> Column:
    """Removes 'Mr. NAME. Mr. Speaker,' style openings at line starts."""
    return F.regexp_replace(text, P.SPEAKER_PREFIX, P.SPEAKER_PREFIX_REPLACEMENT)


def strip_honorific_clause(text: Column) -> Column:
    """Removes a short title-led clause at line starts, keeping its end mark."""
    return F.regexp_replace(text, P.HONORIFIC_CLAUSE, P.HONORIFIC_CLAUSE_REPLACEMENT)


def tidy_block(text: Column) -> Column:
    """Collapses runs of blank lines and trims rules and space at both ends."""
    collapsed = F.regexp_replace(text, P.BLANK_LINE_RUN, "\n\n")
    return F.regexp_replace(collapsed, P.BLOCK_EDGES, "")


# --- markup ------------------------------------------------------------------


def extract_first_pre(text: Column) -> Column:
    """Body of the first <pre> block in any case, else the whole text."""
    return F.when(
        text.rlike(P.FIRST_PRE_BLOCK), F.regexp_extract(text, P.FIRST_PRE_BLOCK, 1)
    ).otherwise(text)


def strip_tags(text: Column) -> Column:
    """Every shortest tag on one line becomes one space."""
    return F.regexp_replace(text, P.MARKUP_TAG, " ")


def space_punctuation(text: Column) -> Column:
    """Spaces around every character outside ASCII letters and digits."""
    return F.regexp_replace(text, P.NON_ALNUM_CHAR, " $1 ")


def collapse_whitespace(text: Column) -> Column:
    """Each run of Unicode white space becomes one space; no trimming."""
    return F.regexp_replace(text, f"{P.WS}+", " ")


def round6(x: Column) -> Column:
    """Rounds half up to six decimals the same way in every engine."""
    return F.floor(x * F.lit(1e6) + F.lit(0.5)) / F.lit(1e6)
