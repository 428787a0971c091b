"""Term statistics of a stream against counting the final corpus. Texts are made up."""

import datetime
import re
from collections import Counter

import pytest

from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS
from corpusflow.streaming import term_statistics as TS


def plain_statistics(files):
    latest = {}
    for f in files:
        try:
            version = (f["ingested_at"], f["file_id"], bytes(f["content"]).decode())
        except UnicodeDecodeError:
            continue
        if f["filename"].endswith(".txt") and "/" not in f["filename"]:
            latest[f["filename"]] = max(latest.get(f["filename"], version), version)
    texts = [text for _, _, text in latest.values() if text.strip()]
    df, cf = Counter(), Counter()
    for text in texts:
        words = [w for w in re.findall(r"\w+", text.lower()) if w not in ENGLISH_STOP_WORDS]
        df.update(set(words))
        cf.update(words)
    return sorted((t, df[t], cf[t], len(texts)) for t in df)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_statistics_of_stored_files(spark, request, scale):
    folder = request.getfixturevalue(scale)
    files = spark.read.parquet(f"{folder}/transcript_files.parquet").collect()
    got = TS.stream_term_statistics(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == plain_statistics(files)


def test_corrections_take_back_what_they_replace(spark, tmp_path):
    def day(d):
        return datetime.datetime(2024, 1, d)

    batches = [
        [(1, "a.txt", b"Tax tax road", day(1)), (2, "b.txt", b"tax", day(1)), (3, "c.txt", b" ", day(1))],
        # A correction, a repeated row and a name that never counts.
        [(4, "a.txt", b"rail tax", day(3)), (2, "b.txt", b"tax", day(1)), (5, "d.md", b"tax", day(1))],
        # A late older version, a text that is blank from now on, and one that no longer is.
        [(6, "a.txt", b"late", day(2)), (7, "b.txt", b"", day(4)), (8, "c.txt", b"road", day(1))],
        [(9, "a.txt", b"\xff", day(9))],
    ]
    seen = []
    for number, rows in enumerate(batches):
        seen += [dict(zip(("file_id", "filename", "content", "ingested_at"), row)) for row in rows]
        table = spark.createDataFrame(rows, "file_id long, filename string, content binary, ingested_at timestamp")
        table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = TS.delivery_stream(spark, f"{tmp_path}/in")
        TS.follow_terms(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        got = TS.read_statistics(spark, f"{tmp_path}/out").collect()
        assert sorted(tuple(r) for r in got) == plain_statistics(seen), number
    assert sorted(tuple(r) for r in got) == [("rail", 1, 1, 2), ("road", 1, 1, 2), ("tax", 1, 1, 2)]
