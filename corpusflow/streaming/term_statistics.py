"""Term statistics that follow a stream of transcripts and their corrections.

The stream keeps, as state per file name, the version that counts and its term counts.
When a newer version arrives, what the old one gave is taken back and what the new one
gives is added. Every micro-batch stores these differences, summed by term, in a folder
of its own, and the statistics are the sums over all folders. A batch that is repeated
after a failure starts from the same state and rewrites its own folder, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corpusflow.functions import text as T
from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS
from corpusflow.session import work_dir
from corpusflow.sources.files import decode_documents, matches_glob
from corpusflow.sources.tables import TRANSCRIPT_FILES, read_table
from corpusflow.streaming.ingest import delivery_stream

# A change of the statistics. Rows without a term count documents.
CHANGES = "term string, df long, cf long"
# The version of a file name that counts; ``filled`` is 0 for blank texts.
HELD = "arrived long, file_id long, filled long, terms array<string>, counts array<long>"


def changes_of_name(
    key: tuple, versions: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """What the versions of one file name that arrived together change."""
    held = state.get if state.exists else (-(2**63), -(2**63), 0, [], [])
    best = tuple(held[:2])
    newest = None
    for rows in versions:
        for arrived, file_id, filled, tokens in zip(
            rows["arrived"], rows["file_id"], rows["filled"], rows["tokens"]
        ):
            if (arrived, file_id) > best:
                best, newest = (int(arrived), int(file_id)), (int(filled), tokens)
    if newest is None:
        return
    filled, tokens = newest
    now, before = Counter(tokens), dict(zip(held[3], held[4]))
    state.update((*best, filled, list(now), list(now.values())))
    rows = [(None, filled - held[2], 0)]
    rows += [
        (term, (term in now) - (term in before), now[term] - before.get(term, 0))
        for term in now.keys() | before.keys()
    ]
    yield pd.DataFrame(rows, columns=["term", "df", "cf"])


def term_changes(files: DataFrame) -> DataFrame:
    """The stream of changes that a stream of delivered files makes to the statistics."""
    texts = decode_documents(files.filter(matches_glob(F.col("filename"))))
    tokens = T.remove_stopwords(T.tokenize(F.col("text")), ENGLISH_STOP_WORDS)
    return (
        texts.select(
            "filename",
            F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("arrived"),
            "file_id",
            (~T.is_blank(F.col("text"))).cast("long").alias("filled"),
            tokens.alias("tokens"),
        )
        .groupBy("filename")
        .applyInPandasWithState(
            changes_of_name, CHANGES, HELD, "append", GroupStateTimeout.NoTimeout
        )
    )


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))


def follow_terms(files: DataFrame, table: str, checkpoint: str) -> None:
    """Brings the statistics in ``table`` up to date with all that the stream ``files``
    has, batch by batch, then stops. Called again with the same ``checkpoint``, it goes on
    where it stopped."""

    def store(changes: DataFrame, batch_id: int) -> None:
        changed = summed(changes).filter("df <> 0 OR cf <> 0")
        changed.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = (
        term_changes(files)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_statistics(spark: SparkSession, table: str) -> DataFrame:
    """``(term, df, cf, n_docs)`` of every term of the corpus as it is now."""
    current = summed(spark.read.schema(CHANGES).parquet(f"{table}/batch=*"))
    n_docs = current.filter("term IS NULL").select(F.col("df").alias("n_docs"))
    return current.filter("term IS NOT NULL AND df > 0").crossJoin(F.broadcast(n_docs))


def stream_term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term statistics of the latest transcripts, kept by a stream in several batches.

    The deliveries arrive in two parts, the second after the stream was stopped.
    """
    out = work_dir(spark, "term-statistics")
    files = read_table(spark, tables_dir, TRANSCRIPT_FILES)
    late = F.pmod(F.xxhash64("file_id"), F.lit(2)) == 1
    for part in (~late, late):
        files.filter(part).write.mode("append").parquet(f"{out}/arriving")
        n_files = len(spark.read.parquet(f"{out}/arriving").inputFiles())
        stream = delivery_stream(
            spark, f"{out}/arriving", max_files_per_trigger=max(1, n_files // 4)
        )
        follow_terms(stream, f"{out}/statistics", f"{out}/checkpoint")
    return read_statistics(spark, f"{out}/statistics")
