"""Speeches, search, labels and contrasts against plain Python. Texts are made up."""

import datetime
import math
import re

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS
from corpusflow.operators import contrast as X

LABELS = ["Title: ", "Section: ", "Date: ", "Volume: ", "Pages: "]


def plain_speeches(text):
    lines = text.removeprefix("\ufeff").split("\n")
    heads = [
        i
        for i in range(len(lines) - 5)
        if all(lines[i + k].startswith(x) for k, x in enumerate(LABELS))
        and re.fullmatch("={3,}", lines[i + 5])
    ]
    for number, (i, end) in enumerate(zip(heads, [*heads[1:], len(lines)]), 1):
        title, section, date, _, pages = (lines[i + k][len(x) :] for k, x in enumerate(LABELS))
        try:
            day = datetime.date.fromisoformat(date.strip()) if len(date.strip()) == 10 else None
        except ValueError:
            day = None
        title = title.rsplit(";", 1)[0].strip()
        yield number, title, section.strip(), day, pages.strip(), "\n".join(lines[i + 6 : end])


def speech(title="A; B; Vol. 1", date="2024-02-29", rule="===", body="\nwords\n"):
    return f"Title: {title}\nSection:  S \nDate: {date}\nVolume: 1\nPages: H1 - H2\n{rule}{body}"


def words_of(text):
    return [w for w in re.findall(r"\w+", text.lower()) if w not in ENGLISH_STOP_WORDS]


def test_one_empty_group_never_wins(spark):
    docs = spark.createDataFrame([("UK", "tax tax"), ("US", "the")], "label string, text string")
    rows = X.contrast_terms(docs, "UK", "US").collect()
    assert [tuple(r) for r in rows] == [("tax", 2, 0, 0.0, "UK")]


def test_missing_cells_count_as_zero(spark):
    members = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (1, 8)], "doc_id long, cluster int")
    cells = spark.createDataFrame([(1, "a", 3.0), (2, "b", 3.0), (2, "c", 1.5)], "doc_id long, term string, weight double")
    rows = X.describe_groups(members, cells, ["cluster"], 2).orderBy("cluster", "rank").collect()
    assert [tuple(r) for r in rows] == [(7, 1, "a", 1.0, 3), (7, 2, "b", 1.0, 3), (8, 1, "a", 3.0, 1)]


def test_new_documents_do_not_influence_each_other(spark):
    known = [(i, f"tax budget member {w}", w) for i, w in enumerate(["minister", "senator"] * 6)]
    labelled = spark.createDataFrame(known, "doc_id long, text string, label string")
    new = spark.createDataFrame([(100, "a Minister"), (101, "unknown"), (102, "tax minister senator")], "doc_id long, text string")
    pair = ("minister", "senator")
    every = {r[0]: r for r in X.nearest_label(labelled, new, pair).collect()}
    assert [every[i]["label"] for i in (100, 101, 102)] == ["minister", None, None]
    alone = X.nearest_label(labelled, new.filter(F.col("doc_id") == 100), pair).first()
    assert alone == every[100]
