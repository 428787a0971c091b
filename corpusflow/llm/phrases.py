"""Phrases whose words occur together more often than chance, per language.

Each task numbers the words of its documents and keeps its texts as shards of such
numbers. Phrases then grow by one word at a time: two frequent phrases that begin at
neighbouring places make a longer one, whose counts are summed across shards. A phrase
can only be frequent if the phrases it begins and ends with are, so only those travel.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import short_batches, text_or_empty
from corpusflow.session import cut_lineage, work_dir
from corpusflow.sources import storage

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2_000
NO_LANGUAGE = "und"

# Words after which a task begins another shard; they bound the memory of a task.
SHARD_WORDS = 2_000_000

# Parts in which the phrases of one language are ranked before their best are merged.
RANKING_PARTS = 64

# Parts in which the frequent words of all languages are numbered.
NUMBERING_PARTS = 4_096

# A phrase is known by the numbers of its words, four bytes each.
_ID_BYTES = 4

# Marks the end of a piece between words; no byte of UTF-8 text has this value.
_BREAK = b"\xff"
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, whose numbers fit 32 bits, in little space.

    The four bytes of the numbers lie apart, since the upper ones are mostly alike.
    """
    numbers = np.stack(columns).astype("<u4")
    planes = numbers.view(np.uint8).reshape(*numbers.shape, 4).transpose(0, 2, 1)
    size = np.array(numbers.shape, "<i8").tobytes()
    return size + pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def _unpacked(content: bytes | pa.Buffer) -> np.ndarray:
    """The columns that ``_packed`` was given, as rows of one array."""
    content = memoryview(content)
    n_columns, length = np.frombuffer(content[:16], "<i8").tolist()
    planes = pa.Codec("zstd").decompress(content[16:], 4 * n_columns * length, asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(n_columns, 4, length).transpose(0, 2, 1)
    return np.ascontiguousarray(planes).view("<u4").reshape(n_columns, length).astype(np.int64)


def _packed_pairs(pairs: np.ndarray, values: np.ndarray) -> bytes:
    """Ascending ``pairs`` with a value each. A pair holds two numbers of 32 bits."""
    return _packed(np.diff(pairs >> 32, prepend=0), pairs & 0xFFFFFFFF, values)


def _unpacked_pairs(content: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    steps, last, values = _unpacked(content)
    return np.cumsum(steps) << 32 | last, values


class _Numbers(dict):
    """Numbers of one language's words, given out from a list that all languages share."""

    def __init__(self, language: str, names: list[tuple[str, bytes]]):
        super().__init__({_BREAK: 0})
        self._language, self._names = language, names

    def __missing__(self, word: bytes) -> int:
        self._names.append((self._language, word))
        self[word] = len(self._names)
        return len(self._names)


def _sharder(folder: str, shard_words: int):
    """Stores the documents of a task in shards and yields the words of each."""
    names = ["shard", "lang", "word", "number", "found"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard, made = TaskContext.get().taskAttemptId() << 20, 0
        text, words, numbers = array("i", [0]), [], {}

        def finished() -> pa.RecordBatch:
            sequence = np.frombuffer(text, np.int32)
            shard = first_shard + made
            storage.write_file(f"{folder}/{shard}", _packed(sequence))
            counts = np.bincount(sequence, minlength=len(words) + 1)[1:]
            languages, spellings = zip(*words) if words else ((), ())
            columns = [
                pa.array(np.full(len(words), shard)),
                pa.array(languages, pa.string()),
                pa.array(spellings, pa.binary()).cast(pa.string()),
                pa.array(np.arange(1, len(words) + 1)),
                pa.array(counts, pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            contents = batch.column("text").cast(pa.binary()).to_pylist()
            for content, language in zip(contents, batch.column("lang").to_pylist()):
                if language not in numbers:
                    numbers[language] = _Numbers(language, words)
                marked = content.lower().translate(_ENDS).replace(_BREAK, b" \xff ")
                text.extend(map(numbers[language].__getitem__, marked.split()))
                text.append(0)
                if len(text) >= shard_words:
                    yield finished()
                    text, words, numbers, made = array("i", [0]), [], {}, made + 1
        if words:
            yield finished()

    return shards


def _neighbours(phrase_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase begins and another one at the next place, and these pairs."""
    begins = phrase_at > 0
    places = np.flatnonzero(begins[:-1] & begins[1:])
    return places, phrase_at[places] << 32 | phrase_at[places + 1]


def _pair_counter(folder: str, n_parts: int, length: int):
    """Counts the pairs of neighbouring frequent phrases of ``length`` words in a shard.

    The group holds those phrases: single words with their numbers in the shard, longer
    ones as pairs of shorter ones. They are kept in a file beside the shard's text, since
    later steps find their phrases through them. Pairs are dealt to ``n_parts`` parts.
    """

    def count(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        if length == 1:
            known = _packed(group["number"].to_numpy(), group["id"].to_numpy())
        else:
            lists = [_unpacked_pairs(x) for x in group["pairs"].to_pylist()]
            pairs, ids = (np.concatenate(x) for x in zip(*lists))
            order = np.argsort(pairs)
            known = _packed_pairs(pairs[order], ids[order])
        storage.write_file(f"{folder}/{shard}-{length}", known)

        text = _unpacked(storage.read_file(f"{folder}/{shard}"))[0]
        numbers, ids = _unpacked(storage.read_file(f"{folder}/{shard}-1"))
        id_of = np.zeros(text.max() + 1, np.int64)
        id_of[numbers] = ids
        phrase_at = id_of[text]
        for size in range(2, length + 1):
            pairs, ids = _unpacked_pairs(storage.read_file(f"{folder}/{shard}-{size}"))
            places, found = _neighbours(phrase_at)
            slot = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
            same = pairs[slot] == found
            phrase_at = np.zeros(len(text), np.int64)
            phrase_at[places[same]] = ids[slot[same]]

        pairs, counts = np.unique(_neighbours(phrase_at)[1], return_counts=True)
        mixed = pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        part = (mixed % np.uint64(n_parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        chosen = np.split(order, starts[1:]) if len(parts) else []
        return pa.table(
            {
                "part": pa.array(parts, pa.int64()),
                "shard": pa.array(np.full(len(parts), shard), pa.int64()),
                "pairs": pa.array([_packed_pairs(pairs[x], counts[x]) for x in chosen], pa.binary()),
            }
        )

    return count


_FREQUENT = "shard long, pairs binary, first long, last long, id long, total long"


def _pair_adder(n_parts: int, min_count: int):
    """Adds up one part of the pairs of all shards and numbers the frequent ones.

    Returns them as rows ``(first, last, id, total)`` and, for every shard that has any,
    its own as a row ``(shard, pairs)``.
    """

    def add(group: pa.Table) -> pa.Table:
        lists = [_unpacked_pairs(x) for x in group["pairs"].to_pylist()]
        pairs, counts = (np.concatenate(x) for x in zip(*lists))
        different, which = np.unique(pairs, return_inverse=True)
        totals = np.bincount(which, counts).astype(np.int64)
        frequent = totals >= min_count
        ids = np.cumsum(frequent) * n_parts + group["part"][0].as_py()
        shards, own, start = [], [], 0
        for shard, (pairs, _) in zip(group["shard"].to_pylist(), lists):
            at = which[start : start + len(pairs)]
            start += len(pairs)
            at = at[frequent[at]]
            if len(at):
                shards.append(shard)
                own.append(_packed_pairs(different[at], ids[at]))
        found = different[frequent]
        columns = [found >> 32, found & 0xFFFFFFFF, ids[frequent], totals[frequent]]
        none = [None] * len(shards)
        return pa.table(
            {
                "shard": pa.array(shards + [None] * len(found), pa.int64()),
                "pairs": pa.array(own + [None] * len(found), pa.binary()),
                **{
                    name: pa.array(none + column.tolist(), pa.int64())
                    for name, column in zip(("first", "last", "id", "total"), columns)
                },
            }
        )

    return add


def _as_phrase(word_id: str) -> Column:
    return F.unhex(F.lpad(F.hex(word_id), 2 * _ID_BYTES, "0"))


def _frequent_words(shard_words_table: DataFrame, min_count: int) -> DataFrame:
    """Rows of words found ``min_count`` times or more in their language, with that
    ``total`` and an ``id`` of 32 bits."""
    part = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBERING_PARTS))
    place = F.dense_rank().over(Window.partitionBy("part").orderBy("lang", "word"))
    return (
        shard_words_table.withColumn("part", part)
        .repartition("part")
        .withColumn("total", F.sum("found").over(Window.partitionBy("part", "lang", "word")))
        .filter(F.col("total") >= min_count)
        .withColumn("id", place.cast("long") * NUMBERING_PARTS + F.col("part"))
        .drop("part", "found")
    )


def _words_in(phrase: Column) -> Column:
    return (F.octet_length(phrase) / _ID_BYTES).cast("int")


def _part(phrase: Column, first: Column | int, count: Column | int) -> Column:
    """``count`` words of ``phrase`` from word ``first`` on, counted from 0."""
    first, count = (x if isinstance(x, Column) else F.lit(x) for x in (first, count))
    return F.substring(phrase, first * _ID_BYTES + 1, count * _ID_BYTES)


def frequent_phrases(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    shard_words: int = SHARD_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """All words and phrases found at least ``min_count`` times in their language.

    Returns ``words (lang, word, phrase, n)``, where ``n`` counts all words of the
    language, and ``phrases (phrase, total)`` of 1 to ``max_words`` words.
    """
    if max_words < 1:
        raise ValueError("max_words must be at least 1")
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    texts = f"{folder}/texts"
    storage.make_folder(texts)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    read = docs.select(
        F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"),
        text_or_empty(F.col(text_col)).alias("text"),
    )
    sharded = short_batches(read).mapInArrow(
        _sharder(texts, shard_words),
        "shard bigint, lang string, word string, number bigint, found bigint",
    )
    shard_words_table = stored(sharded, "shard-words")
    n_shards = max(1, shard_words_table.select("shard").distinct().count())

    sizes = shard_words_table.groupBy("lang").agg(F.sum("found").alias("n"))
    frequent = stored(_frequent_words(shard_words_table, min_count), "frequent-words")
    words = cut_lineage(
        frequent.groupBy("lang", "word", "id")
        .agg(F.max("total").alias("total"))
        .join(sizes, "lang")
        .withColumn("phrase", _as_phrase("id"))
    )

    known = frequent.select("shard", "number", "id")
    longest = words.select("id", "phrase", "total")
    found = longest
    for length in range(1, max_words):
        counted = (
            known.repartition(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_pair_counter(texts, n_shards, length), "part long, shard long, pairs binary")
        )
        added = (
            counted.repartition(n_shards, "part")
            .groupBy("part")
            .applyInArrow(_pair_adder(n_shards, min_count), _FREQUENT)
        )
        pairs = stored(added, f"length-{length + 1}")
        known = pairs.filter(F.col("shard").isNotNull()).select("shard", "pairs")
        # The words of the first phrase and the last word of the second one.
        firsts = longest.select(F.col("id").alias("first"), F.col("phrase").alias("_first"))
        lasts = longest.select(
            F.col("id").alias("last"), _part(F.col("phrase"), length - 1, 1).alias("_last")
        )
        longest = cut_lineage(
            pairs.filter(F.col("shard").isNull())
            .join(firsts, "first")
            .join(lasts, "last")
            .select("id", F.concat("_first", "_last").alias("phrase"), "total")
        )
        found = found.unionByName(longest)
    return words.select("lang", "word", "phrase", "n"), found.select("phrase", "total")


def _with_weakest_cut(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(phrase, lang, n, a, l, r, score)`` of all phrases of two or more words.

    A phrase is cut after each of its words but the last. ``score`` is the floor of
    ``1000 * a * n / (l * r)``, its count ``a`` against those of the two parts; the
    lowest counts, and of equal ones the first.
    """
    phrase = F.col("phrase")
    languages = words.select(F.col("phrase").alias("first"), "lang", "n")
    cuts = (
        phrases.filter(_words_in(phrase) > 1)
        .withColumnRenamed("total", "a")
        .withColumn("first", _part(phrase, 0, 1))
        .join(languages, "first")
        .withColumn("k", F.explode(F.sequence(F.lit(1), _words_in(phrase) - 1)))
        .withColumn("head", _part(phrase, 0, F.col("k")))
        .withColumn("tail", _part(phrase, F.col("k"), _words_in(phrase) - F.col("k")))
    )
    heads = phrases.select(F.col("phrase").alias("head"), F.col("total").alias("l"))
    tails = phrases.select(F.col("phrase").alias("tail"), F.col("total").alias("r"))
    # Products of counts can pass 64 bits, and these types hold them exactly.
    count, words_total = "decimal(15,0)", "decimal(16,0)"
    above = F.lit(1000).cast("decimal(4,0)") * F.col("a").cast(count) * F.col("n").cast(words_total)
    below = F.col("l").cast(count) * F.col("r").cast(count)
    scored = cuts.join(heads, "head").join(tails, "tail").withColumn("above", above)
    score = F.expr("above div below").alias("score")
    return (
        scored.withColumn("below", below)
        .select("phrase", "lang", "n", "a", F.struct(score, "k", "l", "r").alias("cut"))
        .groupBy("phrase", "lang", "n", "a")
        .agg(F.min("cut").alias("cut"))
        .select("phrase", "lang", "n", "a", "cut.l", "cut.r", "cut.score")
    )


def _longest_extensions(phrases: DataFrame) -> DataFrame:
    """``(phrase, before, after)``: the counts of the commonest frequent phrases that have
    one more word before or after a phrase of two words or more."""
    phrase = F.col("phrase")
    shorter = _words_in(phrase) - 1
    none = F.lit(None).cast("bigint")
    sides = F.array(
        F.struct(_part(phrase, 1, shorter).alias("phrase"), "total", none.alias("after")),
        F.struct(_part(phrase, 0, shorter).alias("phrase"), none.alias("total"), F.col("total").alias("after")),
    )
    return (
        phrases.filter(_words_in(phrase) > 2)
        .select(F.inline(sides))
        .groupBy("phrase")
        .agg(F.max("total").alias("before"), F.max("after").alias("after"))
    )


def _spelt(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(phrase, text)``: the words of each phrase, joined by spaces."""
    phrase = F.col("phrase")
    places = phrases.select(
        phrase.alias("whole"), F.explode(F.sequence(F.lit(0), _words_in(phrase) - 1)).alias("place")
    ).withColumn("phrase", _part(F.col("whole"), F.col("place"), 1))
    return (
        places.join(words.select("phrase", "word"), "phrase")
        .groupBy(F.col("whole").alias("phrase"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelt"))
        .select("phrase", F.array_join(F.col("spelt.word"), " ").alias("text"))
    )


def mine_phrases(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
    contained_percent: int = 100,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """The ``top`` phrases of each language by score, as ``(lang, rank, phrase, a, l, r,
    n, score, before, after)``.

    Letters A to Z are lower-cased. A phrase is 2 to ``max_words`` words in a row with
    no punctuation or line end between them, found ``a >= min_count`` times. Its score
    compares ``a`` with the counts ``l`` and ``r`` of the two parts at its weakest cut,
    in a language of ``n`` words. ``before`` and ``after`` are the counts of the
    commonest candidates with one more word on that side, if any; a phrase is left
    out if one of them has at least ``contained_percent`` of its count.

    A null language is ``und``; null and empty texts hold no words, repeated rows count
    each time, other columns are not read, and an empty table gives an empty result.
    """
    words, phrases = frequent_phrases(docs, lang_col, text_col, min_count, max_words, shard_words)
    largest = F.coalesce(F.greatest("before", "after"), F.lit(0))
    kept = (
        _with_weakest_cut(phrases, words)
        .join(_longest_extensions(phrases), "phrase", "left")
        .filter(100 * largest < contained_percent * F.col("a"))
    )
    spelt = kept.join(_spelt(phrases.filter(_words_in(F.col("phrase")) > 1), words), "phrase")
    order = [F.desc("score"), F.desc("a"), F.asc("text")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    in_part = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    best = spelt.withColumn("rank", in_part).filter(F.col("rank") <= top)
    overall = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (
        best.withColumn("rank", overall.cast("long"))
        .filter(F.col("rank") <= top)
        .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score", "before", "after")
    )
