"""Packing documents into fixed-length token sequences: concatenate and cut.

The first pass tokenises every text and numbers its tokens within the task
that read it. Running sums over the task totals then give each document its
place in one long stream of tokens, and fixed windows cut that stream.
Documents that cross a window boundary leave one piece on each side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from corpusflow.llm.common import short_batches
from corpusflow.session import work_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
ID_BYTES = 4

# Words whose ids a task remembers, and the longest of them.
_REMEMBERED = 250_000
_LONGEST = 40

# Latin letters, none of which has a composed form other than itself, as the
# tokenizer writes their bytes.
_LETTERS = {
    code: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
    for code in range(ord("a"), 0x250)
    if chr(code).isalpha()
}


@lru_cache(maxsize=1)
def _loaded(model: str) -> Tokenizer:
    """The tokenizer, loaded once per Python worker."""
    return Tokenizer.from_str(model)


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, worked out when first asked for.

    For a byte-level tokenizer that lower-cases, drops white space and never joins
    letters with other characters. Words of Latin letters need no more than its merge
    rules; all others take its full path.
    """

    def __init__(self, model: str):
        super().__init__()
        self._tokenizer = _loaded(model)
        self._merge = self._tokenizer.model.tokenize

    @staticmethod
    def _numbers(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(punctuation)
        letters = core.lower()
        if not letters.isalpha() or not letters.isascii() and ord(max(letters)) not in _LETTERS:
            ids = self._numbers(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif letters == word:
            merged = self._merge(letters.translate(_LETTERS))
            ids = self._numbers([token.id for token in merged])
        else:
            ids = self[letters] + (self[word[len(core) :]] if len(core) < len(word) else b"")
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of ``text``, followed by the end id."""
        words = text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words)) + END_ID.to_bytes(ID_BYTES, "little")


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, part, part_start, n_tokens, ids)``: the ids of each text with its
    end id, and its place among the tokens of the task that read it.

    The table is written to the shared folder, which fixes the places: a task
    that is repeated replaces its rows as a whole.
    """
    model = Path(tokenizer_file).read_text()

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = WordIds(model), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [words.of_text(text.as_py() or "") for text in batch.column("text")]
            counts = np.array([len(i) // ID_BYTES for i in ids], np.int64)
            ends = start + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(ids), part), pa.int64()),
                    pa.array(ends - counts),
                    pa.array(counts),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            start = int(ends[-1]) if len(ids) else start

    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    path = work_dir(spark, "tokens")
    short_batches(docs).select("doc_id", "text").mapInArrow(
        numbered,
        f"doc_id {id_type}, part bigint, part_start bigint, n_tokens bigint, ids binary",
    ).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """The pieces of ``sequence_tokens``-long sequences, gapless from sequence 0.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` (little-endian 32-bit). Only the
    last sequence can be shorter. Null and empty texts are their end id alone;
    rows that repeat an id are packed as often as they occur; other columns are
    not read; an empty table gives no pieces.
    """
    tokens = tokenized(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), tokenizer_file
    )
    # One row per task of the first pass.
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    parts = totals.select("part", before.alias("part_base"))

    size = F.lit(sequence_tokens).cast("long")
    begin, end = F.col("begin"), F.col("begin") + F.col("n_tokens")

    def piece(sequence):
        first = F.greatest(sequence * size, begin)
        length = F.least((sequence + 1) * size, end) - first
        return F.struct(
            (first - begin).alias("start"),
            length.alias("length"),
            F.col("n_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (first - sequence * size).alias("offset"),
            F.substring(
                "ids",
                ((first - begin) * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
        )

    windows = F.sequence(F.floor(begin / size), F.floor((end - 1) / size))
    return (
        tokens.join(F.broadcast(parts), "part")
        .withColumn("begin", F.col("part_base") + F.col("part_start"))
        .select("doc_id", F.inline(F.transform(windows, piece)))
    )
