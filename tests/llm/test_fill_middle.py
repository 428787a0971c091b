"""Texts here are made up for the tests."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusflow.llm import fill_middle, jobs
from corpusflow.llm.fill_middle import BoundaryIndex, fit_segments
from tests.helpers import assert_matches_sql
from tests.llm.test_jobs import duck_with_documents

WIDTHS = st.sampled_from(["a", "é", "語", "𝄞", " "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(WIDTHS, st.integers(1, 300)), max_size=12), st.integers(1, 64))
def test_index_finds_every_boundary(runs, max_error):
    text = "".join(char * times for char, times in runs)
    index = BoundaryIndex(text.encode(), max_error)
    want = np.cumsum([0] + [len(char.encode()) for char in text])
    assert index.n_chars == len(text)
    assert index.offsets(range(len(text) + 1)) == want.tolist()


def test_segments_follow_the_width_of_characters():
    widths = np.repeat([1, 3, 1], [20_000, 20_000, 20_000])
    segments = fit_segments(np.append(0, np.cumsum(widths)))
    assert 3 <= len(segments) <= 6
    assert len(fit_segments(np.arange(100_000))) == 1


def test_examples_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        made = jobs.fill_in_middle_digests(spark, folder)
        assert_matches_sql(made, duck_with_documents(folder), jobs.FILL_IN_MIDDLE_DIGESTS_SQL)


def test_odd_texts_come_back(spark):
    texts = [None, "", "x", "<", "<P", "a<P>b", "S><M", "é語𝄞" * 40_000, "same", "same"]
    rows = [(i, t, "clash") for i, t in enumerate(texts * 30)] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_middle.fill_in_middle(docs, plain_percent=0, spm_percent=50)
    back = made.withColumn("text", fill_middle.restored_text(F.col("output"), F.col("form")))
    found = sorted((r["doc_id"] or -1, r["text"]) for r in back.collect() if r["doc_id"] != 0)
    assert found == sorted((i or -1, t or "") for i, t, _ in rows if i != 0)
    forms = {r["form"] for r in made.filter("n > 5 and doc_id % 10 <> 5").collect()}
    assert forms == {"psm", "spm"}
    assert made.filter("doc_id % 10 in (0, 1, 5) and form <> 'plain'").isEmpty()
    assert fill_middle.fill_in_middle(docs.filter("false")).isEmpty()
