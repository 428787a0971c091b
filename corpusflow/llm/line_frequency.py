"""Text-quality rules and cross-document line frequency.

Per-text measures (words, symbols, repeated lines, repeated word windows) are
array expressions over one text at a time. Boilerplate is found across
documents: normalised lines are hashed, the distinct documents of each host
that hold a line are counted, and lines above the limit are taken out. A
document of which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import WORD, let, text_or_empty, without_blanks
from corpusflow.session import cut_lineage

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A line is boilerplate of a host if more than so many of the host's distinct
# texts hold it. The number is the same for small and large hosts; a document
# with a few such lines is protected by the share it keeps.
MAX_LINE_DOCS = 6
# A document keeps at least this share of its characters, or it is rejected.
MIN_LEFT_SHARE = 0.3


def _hash_windows(words: Column) -> Column:
    """A hash of every window of eight words, built by doubling: pairs of
    words, pairs of pairs, pairs of those."""

    def paired(width: int):
        return lambda h: F.zip_with(
            F.slice(h, F.lit(1), F.size(h) - width),
            F.slice(h, F.lit(1 + width), F.size(h) - width),
            lambda a, b: F.xxhash64(a, b),
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(let(hashed, paired(1)), paired(2)), paired(4))


def _covered_words(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted positions ``starts``."""
    gaps = F.zip_with(
        F.slice(starts, F.lit(1), F.size(starts) - 1),
        F.slice(starts, F.lit(2), F.size(starts) - 1),
        lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(gaps, F.lit(WINDOW_WORDS), lambda total, gap: total + gap)


def _repeated_starts(windows: Column) -> Column:
    """Sorted positions of all windows whose hash occurs twice or more: equal
    hashes are neighbours once the windows are sorted."""

    def equal_neighbours(w: Column) -> Column:
        both = F.zip_with(
            F.slice(w, F.lit(1), F.size(w) - 1),
            F.slice(w, F.lit(2), F.size(w) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        )
        return F.array_distinct(F.flatten(F.filter(both, lambda pair: pair.isNotNull())))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.sort_array(let(F.sort_array(placed), equal_neighbours))


def repeated_words(words: Column) -> Column:
    """Words inside eight-word windows that are found twice or more in the text."""

    def counted(w: Column) -> Column:
        some = F.size(F.array_distinct(w)) < F.size(w)
        return F.when(some, let(_repeated_starts(w), _covered_words)).otherwise(0)

    return F.when(
        F.size(words) >= WINDOW_WORDS, let(_hash_windows(words), counted)
    ).otherwise(0)


def _lines(text: Column) -> Column:
    """``(hash, size)`` of every line that has a letter or digit, lower-cased
    and with everything else squeezed to single spaces."""
    plain = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "))
    held = F.filter(F.transform(F.split(plain, "\n"), F.trim), lambda line: line != "")
    return F.transform(
        held, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("size"))
    )


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of its whole ``text`` and ``base_failed``.

    Symbols are counted in characters; a repeated line is one with a word that
    equals an earlier line of the text.
    """
    text = text_or_empty(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: without_blanks(line) != "")
    measured = docs.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            "worded_lines": lines,
            "word_chars": F.char_length(without_blanks(text)).cast("long"),
            "n_symbols": F.char_length(
                F.regexp_replace(text, f"[^{SYMBOLS}]+", "")
            ).cast("long"),
        }
    ).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_dup_lines": (
                F.size("worded_lines") - F.size(F.array_distinct("worded_lines"))
            ).cast("long"),
            "n_repeat_words": repeated_words(F.col("words")).cast("long"),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).drop("words", "worded_lines", "text")


def frequent_lines(lines: DataFrame) -> DataFrame:
    """``(host, hash)`` of boilerplate lines.

    ``lines`` has ``host``, ``text_hash`` and ``lines``. Equal texts of a host
    count as one document: copies are duplicates, not boilerplate.
    """
    texts = lines.groupBy("host", "text_hash").agg(F.first("lines").alias("lines"))
    return (
        texts.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("n_docs"))
        .filter(F.col("n_docs") > MAX_LINE_DOCS)
        .select("host", "hash")
    )


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The measures of every row with its verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed`` (too few words, or
    too many in repeated windows), ``n_removed_chars`` (characters of the
    normalised text in boilerplate lines of the row's host), ``left_share`` and
    ``kept``: false if a base rule failed or too little is left. Null text has
    no words; a null host is a host of its own; rows that repeat an id are
    judged one by one. Columns of ``docs`` other than the three named are not
    read; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")
    )
    text = text_or_empty(F.col("text"))
    measured = cut_lineage(
        _measured(
            rows.withColumns(
                {
                    "row_id": F.monotonically_increasing_id(),
                    "text_hash": F.xxhash64(text),
                    "lines": _lines(text),
                }
            )
        )
    )
    boilerplate = frequent_lines(measured.select("host", "text_hash", "lines"))
    held = measured.select(F.col("row_id").alias("line_row"), "host", F.inline("lines"))
    removed = (
        held.join(
            boilerplate.toDF("line_host", "line_hash"),
            F.col("host").eqNullSafe(F.col("line_host")) & (F.col("hash") == F.col("line_hash")),
        )
        .groupBy("line_row")
        .agg(F.sum("size").alias("removed"))
    )
    size = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["size"])
    gone = F.coalesce("removed", F.lit(0).cast("long"))
    left = F.when(size > 0, 1 - gone / size).otherwise(1.0)
    return (
        measured.join(removed, F.col("row_id") == F.col("line_row"), "left")
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            gone.alias("n_removed_chars"),
            left.alias("left_share"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= MIN_LEFT_SHARE))
    )
