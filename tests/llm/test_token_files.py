"""Texts here are made up for the tests."""

import os
import zlib
from struct import pack

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpusflow.llm import jobs, token_files
from corpusflow.llm.token_files import ByteLevelIds, TokenFile, encoded

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER)
LOADED = Tokenizer.from_file(MODEL)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40), max_size=60), st.data())
def test_any_range_of_tokens_is_readable(docs, data):
    content = encoded(list(range(len(docs))), [pack(f"<{len(d)}I", *d) for d in docs])
    file = TokenFile(pa.BufferReader(content))
    flat = [i for d in docs for i in d]
    ids, ends = file.documents()
    assert ids.tolist() == list(range(len(docs)))
    assert np.diff(ends).tolist() == [len(d) for d in docs]
    start = data.draw(st.integers(0, len(flat)))
    stop = data.draw(st.integers(start, len(flat)))
    assert file.tokens(start, stop).tolist() == flat[start:stop]


def test_directory_counts_over_many_blocks():
    flat = np.random.default_rng(3).integers(0, 70_000, 20_000).astype("<u4")
    file = TokenFile(pa.BufferReader(encoded([7], [flat.tobytes()])))
    assert all(file.tokens(i, i + 1)[0] == flat[i] for i in range(0, 20_000, 61))


PIECES = st.sampled_from(
    ["it's", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "Wörter", "12²", "語", "𝄞", "!?", "'S", "<|endoftext|>", "<|end", "²"]
)


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES | st.text(max_size=6), max_size=15).map("".join))
def test_word_wise_ids_equal_the_tokenizer(text):
    ids = LOADED.encode(text, add_special_tokens=False).ids
    assert WORDS.of_text(text) == pack(f"<{len(ids)}I", *ids)


WORDS = ByteLevelIds(open(MODEL).read())


def expected(rows):
    start, found = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = LOADED.encode(text or "", add_special_tokens=False).ids + [0]
        found.append((doc_id, start, len(ids), zlib.crc32(pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    return found


def test_documents_come_back_in_order(spark, odd, tmp_path):
    docs = jobs.documents(spark, odd)
    got = [tuple(r) for r in jobs.token_file_digests(spark, odd).orderBy("start").collect()]
    assert got == expected([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])


def test_odd_rows_and_many_files(spark, tmp_path):
    texts = [None, "", "one two", "é " * 30_000, "same", "same"]
    rows = [(9 - i, t) for i, t in enumerate(texts)] + [(9, "again"), (None, "no id")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, file string")
    folder = f"{tmp_path}/tokens"
    token_files.write_token_files(docs, MODEL, folder, file_tokens=3)
    assert spark.read.parquet(f"{folder}/files").count() > 3
    back = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in back] == expected(rows)
    empty = f"{tmp_path}/empty"
    token_files.write_token_files(docs.filter("false"), MODEL, empty)
    assert token_files.read_token_files(spark, empty).isEmpty()
