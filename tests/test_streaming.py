import os
import tempfile

import pytest

from corpusflow.streaming import ingest as SI
from corpusflow.streaming.corpus_table import CorpusTable
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark


def test_ingest_survives_restart_and_batch_splits(spark, sf001, duck001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    arriving = os.path.join(work, "arriving")
    table = spark.read.parquet(os.path.join(sf001, "transcript_files.parquet"))
    first, second = table.randomSplit([0.5, 0.5], seed=3)
    # The first half arrives as three files, the rest later as two more.
    first.repartition(3).write.parquet(os.path.join(arriving, "a"))
    for name in os.listdir(os.path.join(arriving, "a")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(arriving, "a", name), os.path.join(arriving, "a-" + name))
    corpus = CorpusTable(spark, os.path.join(work, "corpus"))
    checkpoint = os.path.join(work, "checkpoint")
    SI.run_ingest(spark, arriving, corpus, checkpoint, max_files_per_trigger=1)
    second.repartition(2).write.parquet(os.path.join(arriving, "b"))
    for name in os.listdir(os.path.join(arriving, "b")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(arriving, "b", name), os.path.join(arriving, "b-" + name))
    SI.run_ingest(spark, arriving, corpus, checkpoint, max_files_per_trigger=2)
    # A third run finds nothing new and leaves the table as it is.
    SI.run_ingest(spark, arriving, corpus, checkpoint)
    assert_matches_sql(corpus.read(), duck001, SI.INGEST_TRANSCRIPT_STREAM_SQL)


@pytest.fixture
def split_table(spark, sf001, tmp_path):
    """The stored deliveries as a folder of several files."""
    files = spark.read.parquet(os.path.join(sf001, "transcript_files.parquet"))
    files.repartition(5).write.parquet(str(tmp_path / "transcript_files.parquet"))
    return str(tmp_path)


def test_a_table_of_several_files_is_ingested(spark, split_table, duck001):
    table = SI.ingest_transcript_stream(spark, split_table)
    assert_matches_sql(table, duck001, SI.INGEST_TRANSCRIPT_STREAM_SQL)


def test_a_table_of_several_files_is_cleaned_like_a_single_file(spark, split_table, sf001):
    want = rows_of_spark(SI.stream_clean_transcripts(spark, sf001))
    assert want
    assert_same_rows(rows_of_spark(SI.stream_clean_transcripts(spark, split_table)), want)


@pytest.mark.parametrize("scale, con", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_compacted_table_holds_the_latest_versions(spark, request, scale, con):
    table = SI.compact_corpus_table(spark, request.getfixturevalue(scale))
    assert_matches_sql(table, request.getfixturevalue(con), SI.INGEST_TRANSCRIPT_STREAM_SQL)


def batch_of(spark, *rows):
    """Versions made up for the test: a name and the day it came in."""
    values = ", ".join(f"('{n}', 'f', {d}, 'text {d}', timestamp'2024-01-{d:02d}')" for n, d in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(filename, folder, file_id, text, ingested_at)")


def versions(table):
    return sorted((r["filename"], r["ingested_at"].day) for r in table.read().collect())


def n_files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_compaction_keeps_what_readers_see(spark, tmp_path):
    table = CorpusTable(spark, str(tmp_path))
    assert versions(table) == []
    table.compact()
    table.append(batch_of(spark, ("a", 1), ("b", 5)), 0)
    table.append(batch_of(spark, ("a", 3), ("c", 1)), 1)
    seen, before = versions(table), n_files(tmp_path)
    table.compact()
    assert versions(table) == seen == [("a", 3), ("b", 5), ("c", 1)]
    assert n_files(tmp_path) == 1 < before
    names = sorted(os.listdir(tmp_path / "upto=1"))
    table.compact()
    assert sorted(os.listdir(tmp_path / "upto=1")) == names
    # A late older version, a newer one, and the last batch delivered once more.
    table.append(batch_of(spark, ("a", 2), ("c", 9)), 2)
    table.append(batch_of(spark, ("a", 3), ("c", 1)), 1)
    assert versions(table) == [("a", 3), ("b", 5), ("c", 9)]
    table.compact()
    assert versions(CorpusTable(spark, str(tmp_path))) == [("a", 3), ("b", 5), ("c", 9)]
    assert "upto=1" not in os.listdir(tmp_path)


def test_an_unfinished_compaction_is_not_read(spark, tmp_path):
    table = CorpusTable(spark, str(tmp_path))
    table.append(batch_of(spark, ("a", 1)), 0)
    half_written = tmp_path / "upto=0"
    half_written.mkdir()
    assert versions(table) == [("a", 1)]
    table.compact()
    assert versions(table) == [("a", 1)]
