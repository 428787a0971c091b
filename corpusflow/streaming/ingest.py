"""Streaming ingestion: keep the latest decoded version of every file name.

Deliveries arrive as a stream of rows ``(file_id, folder, filename, content,
size_bytes, ingested_at)``. Each micro-batch is filtered, decoded,
deduplicated and appended with ``foreachBatch`` to a ``CorpusTable`` as its
own folder. Readers keep, per name, the version with the greatest
``(ingested_at, file_id)`` over all of them, so a repeated row changes
nothing and a late row never replaces a newer version: the final table is
the same for any split into batches and for any stop and restart. The
streaming checkpoint records which input files were committed, so a restart
neither loses nor repeats a batch; a batch replayed after a crash rewrites
its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import transcripts as C
from corpusflow.session import work_dir
from corpusflow.sources.files import decode_documents, matches_glob
from corpusflow.sources.tables import TRANSCRIPT_FILES, read_table, table_path
from corpusflow.streaming.corpus_table import CorpusTable

CORPUS_COLUMNS = ["filename", "folder", "file_id", "text", "ingested_at"]


def delivery_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Parquet files of deliveries arriving in ``source_dir`` read as a stream.

    ``file_glob`` picks the delivery files among others in the folder; each
    trigger takes at most ``max_files_per_trigger`` new files.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def decoded_batch(batch: DataFrame) -> DataFrame:
    """``*.txt`` rows directly in their folder, valid UTF-8, decoded."""
    listed = batch.filter(matches_glob(F.col("filename"), "*.txt")).dropDuplicates(["file_id"])
    return decode_documents(listed, "skip").select(*CORPUS_COLUMNS)


def run_ingest(
    spark: SparkSession,
    source_dir: str,
    table: CorpusTable,
    checkpoint: str,
    transform=decoded_batch,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1,
) -> None:
    """Processes everything available in the stream, then stops."""

    def each(batch: DataFrame, batch_id: int) -> None:
        table.append(transform(batch), batch_id)

    query = (
        delivery_stream(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_stored(
    spark: SparkSession, tables_dir: str, table: CorpusTable, checkpoint: str, transform=decoded_batch
) -> None:
    """Streams the stored delivery table, which is one file or a folder of files, in
    about four batches if it has that many files."""
    path = table_path(tables_dir, TRANSCRIPT_FILES)
    n_files = len(spark.read.parquet(path).inputFiles())
    # Spark streams the files of a folder, but a single file only if a pattern names it.
    pattern = f"{path[:-1]}[{path[-1]}]"
    run_ingest(spark, pattern, table, checkpoint, transform, "*", max(1, n_files // 4))


def ingest_transcript_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery table streamed into a latest-version corpus table.

    The stream is run twice against the same checkpoint (a stop and a
    restart) and the final table is returned.
    """
    out = work_dir(spark, "ingest-stream")
    table = CorpusTable(spark, f"{out}/corpus")
    ingest_stored(spark, tables_dir, table, f"{out}/checkpoint")
    ingest_stored(spark, tables_dir, table, f"{out}/checkpoint")
    return table.read()


def compact_corpus_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table after two runs of ingestion with a compaction after each.

    The deliveries arrive in two halves, the second one after the first compaction, and
    ingestion resumes from its checkpoint. Each run takes its half in several batches.
    """
    out = work_dir(spark, "compacted-stream")
    arriving, table = f"{out}/arriving", CorpusTable(spark, f"{out}/corpus")
    files = read_table(spark, tables_dir, TRANSCRIPT_FILES)
    quarter = F.pmod(F.xxhash64("file_id"), F.lit(4))
    for half in ((0, 1), (2, 3)):
        for number in half:
            files.filter(quarter == number).write.mode("append").parquet(arriving)
        n_files = len(spark.read.parquet(arriving).inputFiles())
        run_ingest(
            spark, arriving, table, f"{out}/checkpoint", max_files_per_trigger=max(1, n_files // 4)
        )
        table.compact()
    return table.read()


def cleaned_batch(batch: DataFrame) -> DataFrame:
    """US deliveries of one batch decoded and cleaned by the transcript cleaner."""
    us = decoded_batch(batch).filter(
        F.col("folder").startswith("us_raw/")
        | (F.col("folder") == "archive/us_raw")
        | F.col("folder").startswith("incoming/")
    )
    cleaned = C.clean_transcripts(
        us.select(F.col("file_id").alias("doc_id"), "filename", "text")
    ).select(F.col("doc_id").alias("file_id"), F.col("text").alias("clean"))
    return us.join(cleaned, "file_id").select(
        "filename", "folder", "file_id", F.col("clean").alias("text"), "ingested_at"
    )


def stream_clean_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US transcripts cleaned as they arrive; the latest cleaned version per name."""
    out = work_dir(spark, "clean-stream")
    table = CorpusTable(spark, f"{out}/corpus")
    ingest_stored(spark, tables_dir, table, f"{out}/checkpoint", cleaned_batch)
    return table.read()


# --- DuckDB restatement --------------------------------------------------------

INGEST_TRANSCRIPT_STREAM_SQL = """
WITH decoded AS (
    SELECT DISTINCT file_id, folder, filename, ingested_at,
           regexp_replace(try(decode(content)), '\\r\\n?', chr(10), 'g') AS text
    FROM transcript_files
    WHERE filename LIKE '%.txt' AND NOT contains(filename, '/') AND try(decode(content)) IS NOT NULL
)
SELECT filename, folder, file_id, text, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY ingested_at DESC, file_id DESC) AS rn
    FROM decoded
) WHERE rn = 1"""
