"""Corpus assembly: prefixing, merging, upserting, labelling and indexing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import is_blank

# Fixed label codes of the two chambers; anything else is missing.
LABEL_CODES = {"UK": 0, "US": 1}

# File-name prefixes that carry a label, case-sensitive.
LABEL_PREFIXES = {"UK_": "UK", "US_": "US"}


def prefixed(name: Column, prefix: str) -> Column:
    """``prefix + '_' + name``, even when the name already has a prefix."""
    return F.concat(F.lit(f"{prefix}_"), name)


def merge_corpora(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Pools corpora, renaming every file to ``<prefix>_<name>``.

    Each input holds ``filename`` and ``text`` (other columns pass through);
    the result adds ``corpus`` with the prefix. Repeated names are kept.
    """
    parts = [
        df.withColumn("corpus", F.lit(prefix)).withColumn(
            "filename", prefixed(F.col("filename"), prefix)
        )
        for prefix, df in corpora.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def union_labeled(corpora: Mapping[str, DataFrame], label_col: str = "label") -> DataFrame:
    """Tags each corpus with its label and concatenates, keeping duplicates."""
    parts = [df.withColumn(label_col, F.lit(label)) for label, df in corpora.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ensure_prefix(name: Column, prefix: str) -> Column:
    """Adds ``prefix`` unless the name already starts with it (case-sensitive)."""
    return F.when(name.startswith(prefix), name).otherwise(F.concat(F.lit(prefix), name))


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str] = ("ingested_at", "file_id")
) -> DataFrame:
    """The row with the greatest ``order`` values per key.

    A ``max`` over a struct is a partial aggregate: every map task keeps only
    its local winner per key before the exchange, so a key repeated across a
    third of the input still ships one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]
    )


def upsert_corpus(
    base: DataFrame,
    incoming: DataFrame,
    prefix: str = "US_",
    order: Sequence[str] = ("ingested_at", "file_id"),
) -> DataFrame:
    """Incoming files replace same-named base documents; others stay.

    ``incoming`` holds ``file_id, filename, text`` and the ``order`` columns;
    its names get ``prefix`` unless they carry it, and the latest version per
    name wins. ``base`` holds ``doc_id, filename, text``. Output
    ``(source, id, filename, text)`` with source 'incoming' or 'base'.
    """
    named = incoming.withColumn("filename", ensure_prefix(F.col("filename"), prefix))
    latest = latest_per_key(named.select("filename", "text", *order), "filename", order)
    new_rows = latest.select(
        F.lit("incoming").alias("source"), F.col("file_id").alias("id"), "filename", "text"
    )
    kept = base.join(latest.select("filename"), "filename", "left_anti").select(
        F.lit("base").alias("source"), F.col("doc_id").alias("id"), "filename", "text"
    )
    return new_rows.unionByName(kept)


def label_from_prefix(
    docs: DataFrame, prefixes: Mapping[str, str] = LABEL_PREFIXES, label_col: str = "label"
) -> DataFrame:
    """Labels documents by a case-sensitive file-name prefix; drops the rest."""
    label = F.lit(None).cast("string")
    for prefix, value in reversed(list(prefixes.items())):
        label = F.when(F.col("filename").startswith(prefix), F.lit(value)).otherwise(label)
    return docs.withColumn(label_col, label).filter(F.col(label_col).isNotNull())


def drop_blank_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Drops empty and white-space-only texts; the rest stays untrimmed."""
    return docs.filter(~is_blank(F.col(text_col)))


def encode_labels(
    docs: DataFrame,
    mapping: Mapping[str, int] = LABEL_CODES,
    label_col: str = "label",
    code_col: str = "label_id",
) -> DataFrame:
    """Fixed string-to-code mapping; unmapped labels get null."""
    code = F.lit(None).cast("int")
    for value, number in mapping.items():
        code = F.when(F.col(label_col) == F.lit(value), F.lit(number)).otherwise(code)
    return docs.withColumn(code_col, code)


def label_counts(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """Documents per label with the total, largest first (ties by label).

    The window runs over the grouped table, one row per label.
    """
    counts = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_docs"))
    everything = Window.partitionBy()
    ranking = Window.orderBy(F.desc("n_docs"), F.col(label_col))
    return counts.select(
        label_col,
        "n_docs",
        F.sum("n_docs").over(everything).alias("total"),
        F.row_number().over(ranking).alias("rank"),
    )


def assign_row_index(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    name: str = "row_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """A gapless index from 0 in ``order_cols`` order, without a global sort task.

    Rows are range-partitioned and sorted within partitions, then
    checkpointed so partition boundaries stay fixed if a task is retried.
    Each partition's row count gives its offset (one small row per
    partition, broadcast back), and a row's index is its offset plus its
    position inside the partition. ``order_cols`` must order rows totally.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = placed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
        .drop("_part", "_pos", "_first", "_offset")
    )
