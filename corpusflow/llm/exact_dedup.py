"""Exact duplicates by content digest, with frequent digests split off.

A text's digest is the SHA-256 of the text without white space. A
frequent-items sketch (Misra-Gries counters, merged over tasks) names every
digest that may hold a large share of the rows. Their winners are found by an
ordinary partial aggregate and broadcast, so the rows of a heavily copied text
are resolved where they lie; only the remaining digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import small_enough, text_or_empty, without_blanks
from corpusflow.session import cut_lineage

# Frequent digests kept at most, and counters of the sketch. Its error is below
# 4 * rows / SKETCH_COUNTERS, so more frequent digests are always reported.
MAX_FREQUENT = 1_000
SKETCH_COUNTERS = 16_384


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_sha256, n_code_points)`` of every row; null text counts as empty."""
    text = text_or_empty(F.col(text_col))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(without_blanks(text), 256).alias("text_sha256"),
        F.char_length(text).cast("long").alias("n_code_points"),
    )


def _winners(digests: DataFrame) -> DataFrame:
    """The row that stays of each digest: most code points, then smallest id."""
    return digests.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_code_points")).alias("order"), "doc_id")).alias("first"),
        F.count("*").alias("group_size"),
    ).select("text_sha256", F.col("first.doc_id").alias("keep_id"), "group_size")


def frequent_winners(digests: DataFrame) -> DataFrame:
    """Winners of the digests that the sketch reports, verified by exact
    counts; at most ``MAX_FREQUENT`` rows."""
    sketch = F.expr(f"approx_top_k(text_sha256, {MAX_FREQUENT}, {SKETCH_COUNTERS})")
    reported = digests.agg(sketch.alias("top")).select(
        F.explode("top.item").alias("text_sha256")
    )
    copies = digests.join(F.broadcast(reported), "text_sha256", "left_semi")
    return _winners(copies).filter("group_size > 1")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row with the document that stays of its group of equal texts.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per
    input row. Texts are equal if they are equal without white space; the
    longest original stays, on a tie the one with the smallest id. Null and
    empty texts form one group. Rows that repeat an id are separate members
    of their group; a null id sorts before all others. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    digests = cut_lineage(text_digests(docs, id_col, text_col))
    frequent = F.broadcast(cut_lineage(frequent_winners(digests)))
    rest = digests.join(frequent, "text_sha256", "left_anti")
    return (
        digests.join(frequent, "text_sha256")
        .unionByName(rest.join(_winners(rest), "text_sha256"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the ids in the one-column table ``dropped``."""
    gone = small_enough(dropped.toDF("_dropped_id").distinct())
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_dropped_id"]), "left_anti")


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns unchanged.

    An id goes if no row of it stays in any group. Rows that repeat both id and
    text are reduced to one.
    """
    ids = cut_lineage(
        exact_duplicates(docs, id_col, text_col)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    )
    kept = without_ids(docs, ids.filter("NOT kept").select("doc_id"), id_col)
    repeated = ids.filter("kept AND n_rows > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([id_col, text_col])
