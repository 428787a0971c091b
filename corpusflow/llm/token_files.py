"""Token ids in binary files that give any token without decoding its neighbours.

Directly addressable codes: the lowest eight bits of every id form the first level
of a file, and a bitmap marks the ids that go on. The next eight bits of those form
the second level, and so on. A directory of running counts over each bitmap tells
where an id goes on, so one token costs a few reads, wherever it lies.

A file holds, in little-endian order: the header ``(magic, levels, documents)``, the
number of chunks of each level, the document ids, the first token of each document
and the end of the last, and for each level its chunks, bitmap and directory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusflow.llm.common import short_batches, text_or_empty
from corpusflow.sources import storage

END_ID = 0
ID_BYTES = 4
MAGIC = 0x31434144
# Tokens after which a task begins another file; they bound its memory.
FILE_TOKENS = 32_000_000
# Written in place of a null document id.
NO_ID = -(1 << 63)

CHUNK_BITS = 8
# Bits of a bitmap to each entry of its directory.
BLOCK_BITS = 512
_BLOCK_BYTES = BLOCK_BITS // 8

# Documents to a batch of results.
_BATCH_DOCS = 1_000

# Words whose ids a worker remembers, and the longest of them.
_REMEMBERED = 1_000_000
_LONGEST = 40

# How byte-level tokenizers split a text before they merge: letters, digits and other
# characters apart, each with the space before it.
_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{blanks}{letters}{digits}]+"
    r"|[{blanks}]+(?![^{blanks}])|[{blanks}]+"
)
_WORDS = regex.compile(_SPLIT.format(letters=r"\p{L}", digits=r"\p{N}", blanks=r"\s"))
# The same with the characters below U+0250 spelt out, which the faster engine can read.
_LATIN_WORDS = re.compile(
    _SPLIT.format(letters="A-Za-zªµºÀ-ÖØ-öø-\u024f", digits="0-9²³¹¼½¾", blanks="\t-\r \x85\xa0")
)
_BEYOND_LATIN = re.compile("[^\0-\u024f]")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: its own if
    that is printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class ByteLevelIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, merged when first asked for.

    For byte-level tokenizers without a normaliser, whose merges never cross words.
    """

    def __init__(self, model: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(model)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._space = self._letters[ord(" ")]
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._codes = [pack("<I", i) for i in range(self._tokenizer.get_vocab_size())]

    def _numbers(self, ids: list[int]) -> bytes:
        return b"".join([self._codes[i] for i in ids])

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            letters = word.replace(" ", self._space)
        else:
            letters = word.encode().decode("latin-1").translate(self._letters)
        ids = self._numbers([token.id for token in self._merge(letters)])
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of ``text``; one that names a special token takes the full path."""
        if any(token in text for token in self._added):
            return self._numbers(self._tokenizer.encode(text, add_special_tokens=False).ids)
        words = _WORDS if _BEYOND_LATIN.search(text) else _LATIN_WORDS
        return b"".join(map(self.__getitem__, words.findall(text)))


@lru_cache(maxsize=1)
def _word_ids(model: str) -> ByteLevelIds:
    """The words that a Python worker remembers from one task to the next."""
    return ByteLevelIds(model)


def encoded(doc_ids: list[int], texts: list[bytes]) -> bytes:
    """The content of one file: ``texts`` are the 32-bit ids of each document."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    ends = np.cumsum([0] + [len(t) // ID_BYTES for t in texts], dtype="<i8")
    sizes, sections = [], []
    while len(ids) or not sizes:
        more = ids >> CHUNK_BITS > 0
        bitmap = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(bitmap) // _BLOCK_BYTES) * _BLOCK_BYTES, np.uint8)
        padded[: len(bitmap)] = bitmap
        ones = np.bitwise_count(padded).reshape(-1, _BLOCK_BYTES).sum(axis=1, dtype="<i8")
        sizes.append(len(ids))
        sections += [ids.astype(np.uint8), padded, np.cumsum(ones) - ones]
        ids = ids[more] >> CHUNK_BITS
    header = pack(f"<3Q{len(sizes)}Q", MAGIC, len(sizes), len(doc_ids), *sizes)
    parts = [header, np.array(doc_ids, "<i8"), ends, *sections]
    return b"".join(part if isinstance(part, bytes) else part.tobytes() for part in parts)


class TokenFile:
    """Reads documents and tokens of one file at any place."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, n_levels, self.n_docs = self._numbers(0, 3, "<u8").tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        place = 8 * (3 + n_levels)
        self._levels = []
        self._ids_at, self._ends_at = place, place + 8 * self.n_docs
        place = self._ends_at + 8 * (self.n_docs + 1)
        for size in self._numbers(24, n_levels, "<u8").tolist():
            blocks = -(-size // BLOCK_BITS)
            bitmap = place + size
            directory = bitmap + blocks * _BLOCK_BYTES
            self._levels.append((place, bitmap, directory))
            place = directory + 8 * blocks

    def _numbers(self, place: int, count: int, kind: str) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * np.dtype(kind).itemsize, place), kind)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Document ids, and the first token of each with the end of the last."""
        return (
            self._numbers(self._ids_at, self.n_docs, "<i8"),
            self._numbers(self._ends_at, self.n_docs + 1, "<i8"),
        )

    def _ones_before(self, bitmap: int, directory: int, bit: int) -> int:
        """How many bits are set before ``bit``, by its block's entry and that block."""
        block, inside = divmod(bit, BLOCK_BITS)
        if not inside:
            return int(self._numbers(directory + 8 * block, 1, "<i8")[0])
        part = self._numbers(bitmap + block * _BLOCK_BYTES, inside // 8 + 1, "u1").copy()
        part[-1] &= (1 << inside % 8) - 1
        return int(self._numbers(directory + 8 * block, 1, "<i8")[0] + np.bitwise_count(part).sum())

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids of tokens ``start`` to ``stop`` (not included)."""
        found = np.zeros(stop - start, "<u4")
        open_ones = np.arange(stop - start)
        for level, (chunks, bitmap, directory) in enumerate(self._levels):
            if start == stop:
                break
            values = self._numbers(chunks + start, stop - start, "u1").astype("<u4")
            found[open_ones] |= values << np.uint32(CHUNK_BITS * level)
            bits = self._numbers(bitmap + start // 8, (stop - 1) // 8 - start // 8 + 1, "u1")
            first = start % 8
            more = np.unpackbits(bits, bitorder="little")[first : first + stop - start] == 1
            open_ones = open_ones[more]
            if not len(open_ones):
                break
            start = self._ones_before(bitmap, directory, start)
            stop = start + len(open_ones)
        return found


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Writes the token ids of all documents under ``folder``, in ascending order of their
    integer ids, each document followed by ``end_id``.

    Documents are ranged by id over the tasks; each writes its files and lists them in
    the table ``folder/files``. A repeated task writes new files, and only those of the
    attempt that counts are listed. Null and empty texts are their end id alone, rows
    that repeat an id follow each other by text, and a null id comes first. Other
    columns are not read; an empty table gives an empty list.
    """
    model = Path(tokenizer_file).read_text()
    end = end_id.to_bytes(ID_BYTES, "little")
    names = ["file", "part", "number", "n_docs", "n_tokens"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, context = _word_ids(model), TaskContext.get()
        part, attempt = context.partitionId(), context.taskAttemptId()
        doc_ids, texts, size, number = [], [], 0, 0

        def finished() -> pa.RecordBatch:
            path = f"{folder}/tokens-{part:06d}-{number:04d}-{attempt}.dac"
            storage.write_file(path, encoded(doc_ids, texts))
            row = [path, part, number, len(doc_ids), size // ID_BYTES]
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names)

        for batch in batches:
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                texts.append(words.of_text(text) + end)
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                size += len(texts[-1])
                if size >= file_tokens * ID_BYTES:
                    yield finished()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield finished()

    storage.make_folder(folder)
    ordered = (
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"), text_or_empty(F.col(text_col)).alias("text")
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    short_batches(ordered).mapInArrow(
        write, "file string, part bigint, number bigint, n_docs bigint, n_tokens bigint"
    ).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents under ``folder``.

    ``start`` counts the tokens of all documents before this one, over all files;
    ``ids`` are little-endian 32-bit numbers.
    """
    files = spark.read.parquet(f"{folder}/files")
    # One row per file.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")
    listed = files.select("file", before.alias("base")).repartition(max(1, files.count()))
    names = ["doc_id", "start", "n_tokens", "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist()):
                file = TokenFile(pa.BufferReader(storage.read_file(path)))
                doc_ids, ends = file.documents()
                for first in range(0, file.n_docs, _BATCH_DOCS):
                    some = slice(first, first + _BATCH_DOCS)
                    starts, stops = ends[:-1][some], ends[1:][some]
                    tokens = file.tokens(int(starts[0]), int(stops[-1])).tobytes()
                    bounds = (np.append(starts, stops[-1]) - starts[0]) * ID_BYTES
                    ids = [tokens[a:b] for a, b in pairwise(bounds.tolist())]
                    columns = [
                        pa.array(doc_ids[some], mask=doc_ids[some] == NO_ID),
                        pa.array(base + starts),
                        pa.array(stops - starts),
                        pa.array(ids, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return listed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
