"""Mixing sources to target weights by repeating documents.

Sizes are summed per source, each source gets a target by weight, and every
document is emitted ``floor(rate)`` times plus one more copy with the
probability of the remaining fraction, drawn from a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import small_enough, word_count
from corpusflow.session import cut_lineage

# A source is repeated at most so many times.
MAX_REPEATS = 3
SEED = 17
# Steps in which a hash is compared with a probability.
_STEPS = 1 << 30


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: words of every document's whole text."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """``(source, source_size)``; a null source is one of its own."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def cycled_weights(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sizes`` with weights that repeat ``cycle`` over the sources in code-point
    order, null last. One row per source is numbered, not the documents."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.withColumn("weight", F.get(weights, rank % len(cycle)))


def source_targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, weight, target)`` sharing the whole size by weight.

    No target exceeds ``max_repeats`` times its source's size; what is cut off
    goes to the other sources by weight. Sources that reach their limit are
    those with the smallest limit per weight, so with sources in that order
    the common level of the others follows from running sums.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ordered = Window.orderBy("full_at", "source")
    everything = Window.partitionBy()
    levels = (
        weighted.withColumn("full_at", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full_before", F.sum(limit).over(ordered) - limit)
        .withColumn(
            "weight_left",
            F.sum("weight").over(everything) - F.sum("weight").over(ordered) + F.col("weight"),
        )
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
        .withColumn(
            "common_level",
            F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything),
        )
    )
    target = F.least(limit, F.col("weight") * F.coalesce("common_level", "full_at"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _copies(rate: Column, id_col: Column, seed: int) -> Column:
    """``floor(rate)`` plus one with the probability of the fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(_STEPS)) / F.lit(float(_STEPS))
    whole = F.floor(rate)
    return whole + (draw < rate - whole).cast("long")


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with ``_source_size``, ``_target`` and ``_copies``: how often each row
    enters the mix.

    ``targets`` has one row per source and is broadcast after its size is
    checked. Sources without words have no copies.
    """
    small = small_enough(
        targets.select(
            F.col("source").alias("_source"),
            F.col("source_size").alias("_source_size"),
            F.col("target").alias("_target"),
        )
    )
    rate = F.coalesce(F.try_divide("_target", "_source_size"), F.lit(0.0))
    return (
        docs.join(small, docs["source"].eqNullSafe(small["_source"]))
        .withColumn("_copies", _copies(rate, F.col("doc_id"), seed))
        .drop("_source")
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns ``(doc_id, size,
    source_size, target, copies, taken)``, one row per input row; ``taken`` is
    the size times the copies. The same id always draws the same copies, so
    reruns agree, and rows that repeat an id share their draw. Null text has no
    words. Other columns are not read; an empty table gives an empty result.
    """
    sizes = cut_lineage(document_sizes(docs))
    planned = with_copies(sizes, source_targets(cycled_weights(source_sizes(sizes))))
    return planned.select(
        "doc_id",
        "size",
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.col("_copies").alias("copies"),
        (F.col("size") * F.col("_copies")).alias("taken"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with
    the columns of ``docs``, whatever their names. Odd rows are treated as
    ``mix_plan`` does."""
    targets = source_targets(cycled_weights(source_sizes(document_sizes(docs))))
    copies = F.array_repeat(F.lit(0), F.col("_copies").cast("int"))
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return with_copies(rows, targets).select("row", F.explode(copies)).select("row.*")
