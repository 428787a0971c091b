"""Equal documents, pairs exactly on a limit and degenerate matrices, on small
rows made up for the tests."""

import html

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.html import decode_utf8_ignoring_errors, unescape_entities
from corpusflow.operators import evaluation


def cells_of(spark, rows):
    cells = [(d, t, float(w)) for d, row in enumerate(rows) for t, w in row.items()]
    docs = spark.range(len(rows)).withColumnRenamed("id", "doc_id")
    return spark.createDataFrame(cells, "doc_id long, term_id int, weight double"), docs


def test_runs_without_true_labels_have_a_row(spark):
    pairs = spark.createDataFrame(
        [(1, 0, 2, None), (1, 1, 2, None), (2, 1, 2, 1)],
        "run_id long, bin int, n_clusters int, label_id int",
    )
    rows = {r["run_id"]: (r["tp"], r["fp"], r["fn"], r["tn"]) for r in evaluation.binary_metrics(pairs).collect()}
    assert rows == {1: (0, 0, 0, 0), 2: (1, 0, 0, 0)}


def test_character_references_and_broken_bytes(spark):
    texts = ["&#1;|&#x7F;|&#xFDD0;", "&amp;lt; &amp", "&amp;#1;", "&#150;&#0;", "plain", None]
    want = ["\x01|\x7f|﷐", "&lt; &", "&#1;", html.unescape("&#150;&#0;"), "plain", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = rows.select("i", unescape_entities(F.col("t")).alias("t")).orderBy("i").collect()
    assert [r["t"] for r in got] == want
    raw = spark.createDataFrame([(b"a\xffb",), ("é".encode(),)], "b binary")
    assert {r[0] for r in raw.select(decode_utf8_ignoring_errors(F.col("b"))).collect()} == {"ab", "é"}
