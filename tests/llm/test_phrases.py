"""Texts here are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.llm import jobs, phrases
from corpusflow.llm.word_index import WordIndex

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, min_count, max_words=5, top=2000):
    """``rows`` hold language and text. Counts every phrase and compares all of them."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        n = sizes[lang]
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i : i + size]
            for p, a in candidates.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if a >= f[p[i : i + size]]
        }
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min(
                    (1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
                )
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, text.decode(), -a, left, right, n, -score))
    return sorted(found)


def rows_of(df):
    return sorted(tuple(r) for r in df.drop("before", "after").collect())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_index_extends_every_phrase(middle):
    text = np.array([0, *middle, 0], np.int32)
    index = WordIndex.unpacked(WordIndex.packed(text))
    known = np.arange(1, 4).reshape(-1, 1)
    for size in range(2, 6):
        want = Counter(
            tuple(text[i : i + size].tolist()) for i in range(len(text) - size + 1) if text[i : i + size].all()
        )
        found = index.extended(known)
        longer = np.column_stack([found.word, known[found.phrase]])
        assert dict(zip(map(tuple, longer.tolist()), found.count.tolist())) == want
        known = longer


def test_phrases_equal_a_plain_count(spark, odd):
    docs = jobs.documents(spark, odd)
    rows = [(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()]
    assert rows_of(phrases.mine_phrases(docs, min_count=12, shard_words=3_000)) == plain_phrases(rows, 12)


def test_common_phrases_equal_a_plain_count(spark, sf001):
    rows = [(r["lang"], r["text"]) for r in jobs.documents(spark, sf001).select("lang", "text").collect()]
    assert rows_of(jobs.common_phrases(spark, sf001)) == plain_phrases(rows, 100)


def test_odd_texts(spark):
    texts = ["New York, new york. NEW YORK\tcity", "a a a a", "É x É x", None, "", "one\x0btwo one two"] * 3
    rows = [(i, t, [None, "en", ""][i % 3], "clash") for i, t in enumerate(texts)]
    rows += rows[:2]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    want = plain_phrases([(r[2], r[1]) for r in rows], 2, top=4)
    assert rows_of(phrases.mine_phrases(docs, min_count=2, top=4, shard_words=5)) == want
    assert phrases.mine_phrases(docs.filter("false")).isEmpty()
    extended = phrases.mine_phrases(docs, min_count=2).filter("phrase = 'new york'").first()
    assert (extended["before"], extended["after"]) == (None, 4)


def test_numbers_survive_packing():
    pairs = np.array([1 << 32 | 7, 1 << 32 | 0xFFFFFFFF, 0x7FFFFFFF << 32 | 1])
    found, values = phrases._unpacked_pairs(phrases._packed_pairs(pairs, np.array([1, 300, 1 << 31])))
    assert found.tolist() == pairs.tolist() and values.tolist() == [1, 300, 1 << 31]
    assert [len(x) for x in phrases._unpacked_pairs(phrases._packed_pairs(pairs[:0], pairs[:0]))] == [0, 0]


def test_counting_stores_less_than_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrases, "work_dir", lambda *_: str(tmp_path))
    # Random words, made up for the test.
    words = np.random.default_rng(3).integers(10**6, 10**6 + 3_000, (200, 2_000)).astype(str)
    texts = [(" ".join(row), "en") for row in words]
    docs = spark.createDataFrame(texts, "text string, lang string").coalesce(1)
    _, found = phrases.frequent_phrases(docs, min_count=100)
    assert not found.isEmpty()
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file())
    assert 3 * stored < sum(len(text) for text, _ in texts)
