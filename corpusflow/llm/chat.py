"""Collapsing cumulative chat logs and rendering the conversations that stay.

Chat services often log a conversation after every turn, so that each log
begins with all of the earlier ones. A rolling hash identifies every prefix of
every conversation; conversations whose whole hash is a proper prefix of
another go, and of equal ones the first stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import let, small_enough
from corpusflow.session import cut_lineage

# Turn numbers of a conversation that are hashed and rendered together; a
# longer conversation is dealt out in blocks.
BLOCK_TURNS = 256

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _placed(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place`` (the turn number, -1 for null), ``block`` and two
    hashes of the turn and its place."""
    said = [F.coalesce(c, F.lit("\x00")) for c in (F.col("role"), F.col("text"))]
    return turns.withColumn("place", F.coalesce("turn", F.lit(-1)).cast("long")).withColumns(
        {
            "block": F.floor(F.col("place") / BLOCK_TURNS),
            "t1": F.xxhash64(F.lit(1), "place", *said),
            "t2": F.xxhash64(F.lit(2), "place", *said),
        }
    )


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, h1, h2)`` of every prefix of every conversation.

    Hashes of turns are combined by exclusive or. As each covers its place, the
    result identifies the prefix and can be put together from parts: first
    over the blocks of a conversation, then over the turns of each block. A very
    long conversation is so spread over many tasks.
    """
    hashed = (
        _placed(turns)
        .groupBy("conv_id", "block", "place")
        .agg(F.min(F.struct("t1", "t2")).alias("turn"))
        .select("conv_id", "block", "place", "turn.t1", "turn.t2")
    )
    earlier = (
        Window.partitionBy("block_conv")
        .orderBy("block_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        hashed.groupBy(F.col("conv_id").alias("block_conv"), F.col("block").alias("block_no"))
        .agg(F.bit_xor("t1").alias("b1"), F.bit_xor("t2").alias("b2"), F.count("*").alias("n"))
        .select(
            "block_conv",
            "block_no",
            F.coalesce(F.bit_xor("b1").over(earlier), F.lit(0)).alias("e1"),
            F.coalesce(F.bit_xor("b2").over(earlier), F.lit(0)).alias("e2"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("e_n"),
        )
    )
    so_far = (
        Window.partitionBy("conv_id", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within = hashed.select(
        "conv_id",
        "block",
        F.bit_xor("t1").over(so_far).alias("w1"),
        F.bit_xor("t2").over(so_far).alias("w2"),
        F.count("*").over(so_far).alias("w_n"),
    )
    return within.join(
        blocks,
        F.col("conv_id").eqNullSafe(F.col("block_conv")) & (F.col("block") == F.col("block_no")),
    ).select(
        "conv_id",
        (F.col("w_n") + F.col("e_n")).alias("n_turns"),
        F.col("w1").bitwiseXOR(F.col("e1")).alias("h1"),
        F.col("w2").bitwiseXOR(F.col("e2")).alias("h2"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_equal)`` of the conversations that no longer one
    begins with; of equal ones the smallest id, with their number."""
    prefixes = cut_lineage(
        prefix_hashes(turns).select("conv_id", F.struct("n_turns", "h1", "h2").alias("prefix"))
    )
    whole = prefixes.groupBy("conv_id").agg(F.max("prefix").alias("whole"))
    longer = (
        prefixes.join(
            whole.withColumnRenamed("conv_id", "whole_conv"),
            F.col("conv_id").eqNullSafe(F.col("whole_conv")),
        )
        .filter(F.col("prefix.n_turns") < F.col("whole.n_turns"))
        .select("prefix")
        .distinct()
    )
    return (
        whole.groupBy("whole")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
        .join(longer, F.col("whole") == F.col("prefix"), "left_anti")
        .select("conv_id", F.col("whole.n_turns").alias("n_turns"), "n_equal")
    )


def render_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup; a missing role is ``unknown``, missing text empty."""
    return F.concat(
        F.lit(TURN_START),
        F.coalesce(role, F.lit("unknown")),
        F.lit("\n"),
        F.coalesce(text, F.lit("")),
        F.lit(TURN_END + "\n"),
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """The maximal conversations of a chat log in chat markup.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``(conv_id, part, n_turns, n_equal, text)``: the rendered turns in order, in
    parts of up to ``BLOCK_TURNS`` turn numbers (most conversations are one
    part), with the conversation's length and the number of equal
    conversations it stands for. Rows that repeat a turn count once; of
    different rows with one turn number, one chosen by hash stays. A null turn
    number comes first; rows with a null ``conv_id`` are one conversation; other
    columns are not read. An empty table gives an empty result.
    """
    said = turns.select("conv_id", "turn", "role", "text")
    kept = small_enough(maximal_conversations(said)).withColumnRenamed("conv_id", "kept_conv")

    def one_per_place(sorted_turns: Column) -> Column:
        return F.filter(
            sorted_turns,
            lambda t, i: (i == 0) | (t["place"] != F.get(sorted_turns, i - 1)["place"]),
        )

    rendered = F.struct("place", "t1", "t2", render_turn(F.col("role"), F.col("text")).alias("said"))
    return (
        _placed(said)
        .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_conv")))
        .groupBy("conv_id", "block", "n_turns", "n_equal")
        .agg(F.sort_array(F.collect_set(rendered)).alias("turns"))
        .select(
            "conv_id",
            F.col("block").alias("part"),
            "n_turns",
            "n_equal",
            F.array_join(let(F.col("turns"), one_per_place)["said"], "").alias("text"),
        )
    )
