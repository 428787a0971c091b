"""Screening, members, rising terms and label checks against plain Python. Texts are made up."""

import datetime
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.functions.stopwords import ENGLISH_STOP_WORDS
from corpusflow.operators import classification, contrast, screening
from corpusflow.operators.transcripts import clean_transcripts
from tests.test_insight import plain_speeches, speech


def plain_reason(name, content):
    if not name.endswith(".txt") or "/" in name:
        return None, None, "name"
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return None, None, "encoding"
    text = text.replace("\r\n", "\n").replace("\r", "\n").removeprefix("\ufeff")
    speeches, blocks = len(list(plain_speeches(text))), len(re.findall("(?s)<pre>.*?</pre>", text))
    reason = None if blocks >= speeches else "lost block"
    return speeches, blocks, "blank" if not text.strip() else "no block" if not blocks else reason


def test_screening_of_made_up_files(spark):
    good = speech(body="\n<pre>\nwords\n</pre>\n")
    files = [
        ("a.txt", good.encode()), ("a.TXT", good.encode()), ("b/a.txt", good.encode()), ("c.txt", b"\xff<pre></pre>"),
        ("d.txt", "\ufeff \r\n ".encode()), ("e.txt", b""), ("f.txt", good.replace("pre", "PRE").encode()),
        ("g.txt", (good + speech()).encode()), ("h.txt", b"<pre> <pre></pre> </pre> <pre>"),
        ("i.txt", ("\ufeff" + good + good).replace("\n", "\r\n").encode()), ("j.txt", good.replace("\n", "\r").encode()),
    ]
    rows = spark.createDataFrame([(i, *f) for i, f in enumerate(files)], "file_id long, filename string, content binary")
    got = screening.screen_files(rows).orderBy("file_id").collect()
    assert [(r["n_speeches"], r["n_blocks"], r["reason"]) for r in got] == [plain_reason(*f) for f in files]
    assert {r["reason"] for r in got} == {None, "name", "encoding", "blank", "no block", "lost block"}


def test_screened_files_are_kept_apart(spark, tmp_path):
    rows = spark.createDataFrame([(1, b"x", None), (2, b"y", "blank"), (3, b"z", None)], "file_id long, content binary, reason string")
    screening.write_screened(rows, f"{tmp_path}/out")
    good, bad = (screening.read_screened(spark, f"{tmp_path}/out", p) for p in ("good", "quarantine"))
    assert sorted(r["file_id"] for r in good.collect()) == [1, 3]
    assert [(r["file_id"], bytes(r["content"]), r["reason"]) for r in bad.collect()] == [(2, b"y", "blank")]


def plain_member(text):
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    for i, line in enumerate(lines):
        if line.startswith("HON. "):
            place = (lines[i + 1 :] or [""])[0].lower()
            return line[5:].strip().upper(), place[3:].strip() if place.startswith("of ") else None
    return None


def plain_rising(docs):
    counts = defaultdict(Counter)
    for group, year, text in docs:
        counts[group, year].update(w for w in re.findall(r"\w+", text.lower()) if w not in ENGLISH_STOP_WORDS)
    for (group, year), now in counts.items():
        before = counts.get((group, year - 1), Counter())
        n, m = now.total(), before.total()
        found = []
        for term in now if n and m else ():
            a, b = now[term], before[term]
            if a * m > b * n:
                share = (a + b) / (n + m)
                value = 2 * sum(c * math.log(c / (share * t)) for c, t in ((a, n), (b, m)) if c)
                found.append((-round(value, 6), term, a, b))
        for rank, (value, term, a, b) in enumerate(sorted(found)[:10], 1):
            yield (group, year, rank, term, a, b), -value


def test_rising_terms_need_the_year_before(spark):
    docs = [("UK", 2020, "tax tax road"), ("UK", 2021, "tax road road rail"), ("UK", 2023, "new"), ("US", 2021, "the"), ("US", 2022, "x")]
    table = spark.createDataFrame(docs, "country string, year int, text string")
    rows = contrast.rising_terms(table, "country").collect()
    assert {tuple(r[:6]) for r in rows} == {("UK", 2021, 1, "rail", 1, 0), ("UK", 2021, 2, "road", 2, 1)}
    assert contrast.rising_terms(table.limit(0), "country").count() == 0


def plain_logistic(x, y):
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.ones(x.shape[1])
    penalty[-1] = 0
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
    return w


def test_label_checks_without_enough_labels(spark):
    def judged(rows):
        labels = spark.createDataFrame(rows, "doc_id long, label string")
        vectors = labels.select("doc_id", F.lit(2).alias("size"), F.array(F.lit(1)).alias("indices"), F.array(F.lit(1.0)).alias("values"))
        found = classification.cross_validate(vectors, labels, ("UK", "US"))
        report = classification.prediction_report(found, "US").first()
        return sorted((r["doc_id"], r["p_second"], r["predicted"]) for r in found.collect()), tuple(report)[:4]

    assert judged([(0, "US"), (5, "UK"), (3, None)]) == ([(0, None, None), (5, None, None)], (0, 0, 0, 0))
    assert judged([(0, "US"), (1, "UK")]) == ([(0, 0.0, "UK"), (1, 1.0, "US")], (0, 1, 1, 0))
    assert judged([(0, "us")])[0] == []


def test_few_passes_fit_rare_terms(spark):
    """Random rows, made up for the test: most terms are in a document or two."""
    rng = np.random.default_rng(4)
    x = np.zeros((200, 400))
    for row in x:
        row[rng.integers(0, 400, 4)] = 4 * rng.random(4)
        row[:3] = 5 * rng.random(3)
    y = x[:, 0] + rng.random(200) > 3
    rows = [(i, "US" if y[i] else "UK", 400, np.flatnonzero(r).tolist(), r[r > 0].tolist()) for i, r in enumerate(x)]
    table = spark.createDataFrame(rows, "doc_id long, label string, size int, indices array<int>, values array<double>")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("fit", "label models")
    found = classification.cross_validate(table.drop("label"), table.select("doc_id", "label"), ("UK", "US")).collect()
    passes = len(jobs.getJobIdsForGroup("fit"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for fold in range(5):
        used = np.arange(200) % 5 != fold
        w = plain_logistic(x[used], y[used].astype(float))
        for r in found:
            if r["fold"] == fold:
                p = 1 / (1 + np.exp(-x[r["doc_id"]] @ w[:-1] - w[-1]))
                assert r["p_second"] == pytest.approx(p, rel=1e-4)
    assert passes < 250
