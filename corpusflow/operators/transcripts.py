"""Transcript cleaning: preformatted blocks, line rules and block rewrites.

A transcript is split into blocks ``(doc_id, block_no, text)`` and lines
``(doc_id, block_no, line_no, line)``. The line rules that look at
neighbouring lines run as windows partitioned by ``(doc_id, block_no)``.
Documents arrive hash-partitioned by ``doc_id`` (see
``sources.files.distinct_files``), and that one partitioning serves every
window, the re-assembly of lines into blocks and blocks into documents, so
the whole cleaner costs a single exchange of the raw files.

Order matters: each step sees the output of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions import patterns as P
from corpusflow.functions import text as T

BLOCK_KEY = ("doc_id", "block_no")


def extract_pre_blocks(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every lower-case ``<pre>…</pre>`` body, in order; other text is discarded.

    Unclosed or upper-case blocks yield nothing; files without blocks give no
    rows. Output ``(doc_id, block_no, text)``.
    """
    bodies = F.regexp_extract_all(F.col(text_col), F.lit(P.PRE_BLOCK), 1)
    return docs.select("doc_id", F.posexplode(bodies).alias("block_no", "text"))


def split_lines(blocks: DataFrame) -> DataFrame:
    """One row per LF-separated line, empty lines kept, ``line_no`` from 0."""
    return blocks.select(
        "doc_id",
        "block_no",
        F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line_no", "line"),
    )


def drop_bracket_lines(lines: DataFrame) -> DataFrame:
    """Drops lines holding a '[' with a later ']' (page tags and the like)."""
    return lines.filter(~T.has_bracket_span(F.col("line")))


def drop_separator_lines(lines: DataFrame) -> DataFrame:
    """Drops rules made of three or more '_' or '='."""
    return lines.filter(~T.is_separator_line(F.col("line")))


def drop_boilerplate_lines(lines: DataFrame, phrases=P.BOILERPLATE_PHRASES) -> DataFrame:
    """Drops lines holding any publisher boilerplate phrase (case-sensitive)."""
    return lines.filter(~T.has_boilerplate(F.col("line"), phrases))


def drop_date_lines(lines: DataFrame) -> DataFrame:
    """Drops lines that are only a written weekday date."""
    return lines.filter(~T.is_date_line(F.col("line")))


def drop_heading_runs(lines: DataFrame, min_letters: int = 6) -> DataFrame:
    """Drops upper-case headings, heading runs and the blanks that follow them.

    Gaps and islands: ``grp`` counts the lines that are neither blank nor a
    heading, up to the current one. In each group, the first heading and
    everything after it in the group go when the group holds two or more
    headings, or when that heading opens the block or follows a blank line.
    Neighbours come from ``lag`` because earlier rules leave gaps in
    ``line_no``.
    """
    by_block = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    running = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_group = Window.partitionBy(*BLOCK_KEY, "_grp")

    blank = T.is_blank(F.col("line"))
    heading = T.is_heading(F.col("line"), min_letters)
    marked = (
        lines.withColumn("_blank", blank)
        .withColumn("_heading", heading)
        .withColumn(
            "_after_gap", F.coalesce(F.lag("_blank").over(by_block), F.lit(True))
        )
        .withColumn(
            "_grp",
            F.sum(F.when(~F.col("_blank") & ~F.col("_heading"), 1).otherwise(0)).over(
                running
            ),
        )
    )
    grouped = (
        marked.withColumn(
            "_first_heading", F.min(F.when(F.col("_heading"), F.col("line_no"))).over(by_group)
        )
        .withColumn("_headings", F.sum(F.col("_heading").cast("int")).over(by_group))
        .withColumn(
            "_drop_group",
            (F.col("_headings") >= 2)
            | F.max(
                F.when(
                    F.col("line_no") == F.col("_first_heading"), F.col("_after_gap")
                )
            ).over(by_group),
        )
    )
    dropped = (
        F.col("_first_heading").isNotNull()
        & (F.col("line_no") >= F.col("_first_heading"))
        & F.coalesce(F.col("_drop_group"), F.lit(False))
    )
    return grouped.filter(~dropped).select(*lines.columns)


def drop_isolated_lines(lines: DataFrame, max_words: int = 9) -> DataFrame:
    """Drops short stand-alone lines (member names, places) between blanks.

    A non-blank line goes when its neighbours are blank or absent, it has at
    most ``max_words`` words and its stripped text does not end with '.'.
    """
    by_block = Window.partitionBy(*BLOCK_KEY).orderBy("line_no")
    line = F.col("line")
    prev_blank = F.coalesce(T.is_blank(F.lag("line").over(by_block)), F.lit(True))
    next_blank = F.coalesce(T.is_blank(F.lead("line").over(by_block)), F.lit(True))
    # is_blank(null) is True, so an absent neighbour already counts as blank.
    isolated = (
        ~T.is_blank(line)
        & prev_blank
        & next_blank
        & (T.word_count(line) <= max_words)
        & ~T.strip_ws(line).endswith(".")
    )
    return lines.withColumn("_isolated", isolated).filter(~F.col("_isolated")).drop(
        "_isolated"
    )


def join_lines(lines: DataFrame) -> DataFrame:
    """Lines back into block text, in ``line_no`` order, joined by LF."""
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy(*BLOCK_KEY).agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text")
    )


def delete_apostrophe_entities(blocks: DataFrame) -> DataFrame:
    """Deletes '&#x27;' from block text; other entities stay."""
    return blocks.withColumn("text", T.delete_apostrophe_entity(F.col("text")))


def strip_speaker_prefix(blocks: DataFrame) -> DataFrame:
    """Removes 'Mr. NAME. Mr. Speaker,' openings at line starts."""
    return blocks.withColumn("text", T.strip_speaker_prefix(F.col("text")))


def strip_honorific_clause(blocks: DataFrame) -> DataFrame:
    """Removes short title-led clauses at line starts, keeping the end mark."""
    return blocks.withColumn("text", T.strip_honorific_clause(F.col("text")))


def tidy_block(blocks: DataFrame) -> DataFrame:
    """Collapses blank-line runs and trims rules and white space at both ends."""
    return blocks.withColumn("text", T.tidy_block(F.col("text")))


def assemble_documents(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Each document's non-empty blocks in order, joined by LF.

    Every row of ``docs`` is kept; one without such blocks gets ''. Output
    ``(doc_id, filename, text)``.
    """
    ordered = F.sort_array(F.collect_list(F.struct("block_no", "text")))
    joined = (
        blocks.filter(F.col("text") != "")
        .groupBy("doc_id")
        .agg(F.array_join(F.transform(ordered, lambda x: x["text"]), "\n").alias("_body"))
    )
    return docs.select("doc_id", "filename").join(joined, "doc_id", "left").select(
        "doc_id", "filename", F.coalesce(F.col("_body"), F.lit("")).alias("text")
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """The line rules in their fixed order."""
    return (
        lines.transform(drop_bracket_lines)
        .transform(drop_separator_lines)
        .transform(drop_boilerplate_lines)
        .transform(drop_date_lines)
        .transform(drop_heading_runs)
        .transform(drop_isolated_lines)
    )


def rewrite_blocks(blocks: DataFrame) -> DataFrame:
    """The block rewrites in their fixed order, as one projection."""
    text = F.col("text")
    text = T.delete_apostrophe_entity(text)
    text = T.strip_speaker_prefix(text)
    text = T.strip_honorific_clause(text)
    text = T.tidy_block(text)
    return blocks.select(*BLOCK_KEY, text.alias("text"))


def cleaned_blocks(docs: DataFrame) -> DataFrame:
    """``(doc_id, block_no, text)``: the blocks of each document after all cleaning steps."""
    return rewrite_blocks(join_lines(clean_lines(split_lines(extract_pre_blocks(docs)))))


def clean_transcripts(docs: DataFrame) -> DataFrame:
    """The full transcript cleaner: blocks, line rules, rewrites, re-assembly.

    ``docs`` holds ``(doc_id, filename, text)``; the result has the same
    columns with the cleaned text, one row per input document.
    """
    return assemble_documents(cleaned_blocks(docs), docs)


def cleaning_report(pairs: DataFrame, before: str = "raw_text", after: str = "text") -> DataFrame:
    """Adds characters before and after cleaning and the percentage removed.

    ``pairs`` holds an original and a cleaned text per row. Characters are
    code points; an empty original gives a null percentage instead of failing.
    """
    n_before = F.char_length(before).cast("long")
    n_after = F.char_length(after).cast("long")
    return (
        pairs.withColumn("chars_before", n_before)
        .withColumn("chars_after", n_after)
        .withColumn("chars_saved", F.col("chars_before") - F.col("chars_after"))
        .withColumn(
            "pct_reduction",
            F.lit(100.0)
            * (F.lit(1.0) - F.try_divide(F.col("chars_after"), F.col("chars_before"))),
        )
    )
