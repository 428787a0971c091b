"""Small hand-made rows for every training-data operator. All texts, labels,
addresses and chat turns here are made up for the tests."""

import os
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpusflow.llm import chat, exact_dedup, licences, line_frequency, linear, mixing
from corpusflow.llm import near_dedup, packing, quality, toxicity, url_reputation

DOCS = "doc_id long, text string, lang string, source string, kept string, hash string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def docs_of(spark, texts, sources=None):
    """Documents numbered from 0, with columns that clash with the operators' own."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, "en", s, "x", "y") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCS)


def words(start, n):
    return " ".join(f"w{start + k}" for k in range(n))


ODD_TEXTS = [None, "", " \n\t", "one", "one", words(0, 40), words(0, 40), "é " * 30_000]

OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "near": near_dedup.near_duplicates,
    "rules": line_frequency.quality_rules,
    "mix": mixing.mix_plan,
    "licences": licences.scan_licences,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_their_number(spark, name):
    docs = docs_of(spark, ODD_TEXTS, [None, "a", "a", "b", "b", "b", None, "a"])
    repeated = docs.unionByName(docs.limit(3)).unionByName(
        docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    )
    assert OPERATORS[name](repeated).count() == 12
    assert OPERATORS[name](docs.filter("false")).count() == 0


def test_exact_duplicates_keep_the_longest_original(spark):
    docs = docs_of(spark, ["a b", "a  b", "ab", "a\tb ", None, "", "other"])
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert [rows[i]["keep_id"] for i in range(7)] == [1, 1, 1, 1, 4, 4, 6]
    assert [rows[i]["group_size"] for i in range(7)] == [4, 4, 4, 4, 2, 2, 1]
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 4, 6]


def test_text_measures_match_a_plain_count(spark):
    period = words(0, 9)
    texts = [f"{period} x {period} y", words(0, 30), "a | b\n\n a | b\na | b #", period * 3]
    rows = {r["doc_id"]: r for r in line_frequency.quality_rules(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = text.split()
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {
            k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)
        }
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(w), len(covered))
    assert (rows[2]["n_symbols"], rows[2]["n_dup_lines"]) == (4, 0)


def test_boilerplate_lines_reject_depleted_documents(spark):
    menu = "home " + words(500, 25)
    texts = [f"{menu}\nstory {k}" for k in range(30)] + [words(1000 * k, 30) for k in range(1, 90)]
    rows = line_frequency.quality_rules(docs_of(spark, texts)).collect()
    assert all(r["kept"] == (r["doc_id"] >= 30) for r in rows)


def test_boilerplate_lines_count_the_same_on_a_large_host(spark):
    menu = "home " + words(500, 25)
    texts = [f"{menu}\nstory {k}" for k in range(7)] + [words(1000 * k, 30) for k in range(1, 400)]
    rare = "about " + words(900, 25)
    texts += [f"{rare}\nstory {k}" for k in range(6)]
    rows = line_frequency.quality_rules(docs_of(spark, texts)).collect()
    assert all(r["kept"] == (r["doc_id"] >= 7) for r in rows)


def test_mix_reaches_capped_targets(spark):
    texts = [words(0, 10)] * 3_000 + [words(0, 10)] * 300 + [words(0, 10)] * 700
    docs = docs_of(spark, texts, ["a"] * 3_000 + ["b"] * 300 + [None] * 700)
    rows = mixing.mix_plan(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
    found = {r["source_size"]: r for r in rows.collect()}
    # The second source stops at three times its size, as does the third; the
    # first takes the rest.
    assert {k: round(r["target"]) for k, r in found.items()} == {30_000: 10_000, 3_000: 9_000, 7_000: 21_000}
    assert all(abs(r["taken"] / r["target"] - 1) < 0.1 for r in found.values())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() * 10 == sum(r["taken"] for r in found.values())


def brute_components(texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    found = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    found[a] = found[b] = min(found[a], found[b])
    return found


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", "Short text", "short TEXT", "other text"]
    for family in range(6):
        base = words(1_000 * family, 150).split()
        for _ in range(12):
            edited = list(base)
            for at in rng.choice(150, rng.integers(0, 5), replace=False):
                edited[at] = f"e{rng.integers(10**6)}"
            texts.append(" ".join(edited))
            base = edited if rng.random() < 0.3 else base
    rows = near_dedup.near_duplicates(docs_of(spark, texts)).collect()
    assert [r["component_id"] for r in sorted(rows, key=lambda r: r["doc_id"])] == brute_components(texts)


def test_near_duplicates_on_a_shared_template(spark):
    # All documents are 82 % alike; each two neighbours are 86 % alike.
    page = words(0, 400)
    texts = [
        f"{page} {words(10_000 + 100 * (k // 2), 12)} {words(100_000 + 100 * k, 32)}" for k in range(400)
    ]
    rows = near_dedup.near_duplicates(docs_of(spark, texts)).collect()
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in rows)


def test_pipeline_drops_documents_from_80_percent(spark):
    # 82 % and 78 % alike.
    texts = [f"{words(1_000 * (k // 2), 104)} {words(10_000 + 100 * k, 11 + k // 2 * 3)}" for k in range(4)]
    docs = docs_of(spark, texts)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3]
    assert near_dedup.drop_near_duplicates(docs).count() == 4


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("aBs't.,! \n\téΣİ́1²_-"), max_size=40))
def test_word_tokenizer_equals_the_whole_text(text):
    model = open(TOKENIZER, encoding="utf-8").read()
    want = Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids + [packing.END_ID]
    assert packing.WordIds(model).of_text(text) == np.array(want, "<u4").tobytes()


def test_packing_is_an_exact_round_trip(spark):
    texts = [None, "", "a few words", words(0, 400), "one", words(7, 90)]
    pieces = packing.pack_sequences(docs_of(spark, texts).repartition(3), TOKENIZER, sequence_tokens=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    at = 0
    for r in rows:
        assert (r["sequence_id"], r["offset"]) == divmod(at, 64)
        at += r["length"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == i)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(ids, "<u4").tolist() == want
    assert packing.pack_sequences(docs_of(spark, []), TOKENIZER).count() == 0


def test_url_rules_and_reputation(spark):
    urls = [
        None, "no scheme", "http://WWW.Example.org/es/1", "http://a.b.org/x?q#f", "http://a.org",
        "https://x.com/de/1",
    ]
    urls += [f"http://bad.site.net/{k}" for k in range(40)] + [f"http://good.site.net/{k}" for k in range(40)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")],
        "rule_host string, rule_path string, action string",
    )
    bad = F.when(F.col("url").contains("site.net"), F.col("url").contains("bad."))
    rows = {r["page_id"]: r for r in url_reputation.filter_urls(pages, rules, bad).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(6)] == [
        ("", "", None), ("", "", None), ("www.example.org", "/es/1", "example.org/es/"),
        ("a.b.org", "/x", "org/"), ("a.org", "", None), ("x.com", "/de/1", "com/de/"),
    ]
    assert {rows[i]["verdict"] for i in range(6, 46)} == {"block"}
    assert {rows[i]["verdict"] for i in range(46, 86)} == {"allow"}


def test_registered_domains(spark):
    want = {
        "a.b.example.org": ("example.org", "org"), "www.shop.co.uk": ("shop.co.uk", "co.uk"),
        "co.uk": ("co.uk", "co.uk"), "shop.com.au:8080": ("shop.com.au", "com.au"), "": ("", ""),
        "10.0.0.1:80": ("10.0.0.1", ""), "localhost": ("localhost", "localhost"), "x.co.de.com": ("de.com", "com"),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    rows = hosts.select("host", *url_reputation.registered_domain(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == want


def test_sites_under_one_country_registry_are_judged_apart(spark):
    # Made-up hosts: one registered domain full of spam, many good ones beside it.
    urls = [f"http://h{k}.spam.co.uk/{n}" for k in range(10) for n in range(5)]
    urls += [f"http://site{k}.co.uk/{n}" for k in range(60) for n in range(5)]
    urls += ["http://new.spam.co.uk/", "http://new.co.uk/", "http://new.co.uk/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([], "rule_host string, rule_path string, action string")
    bad = F.when(~F.col("url").contains("/new."), F.col("url").contains("spam"))
    found = url_reputation.filter_urls(pages, rules, bad)
    rows = {r["page_id"]: r["verdict"] for r in found.collect()}
    assert [rows[i] for i in range(len(urls))] == ["block"] * 50 + ["allow"] * 300 + ["block", "allow", "allow"]
    assert url_reputation.filter_urls(pages.limit(0), rules, bad).count() == 0


def test_licences_follow_ordered_sentences(spark):
    use = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    name = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = [f"{use}\n1. Keep this.\n{name}", f"{name} {use}", "Text.\nReleased under the MIT License.", "No licence here."]
    rows = {r["doc_id"]: r["licences"] for r in licences.scan_licences(docs_of(spark, texts)).collect()}
    assert rows == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 2: ["MIT"], 3: []}


GPL = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the"
    " GNU General Public License as published by the Free Software Foundation{} either version {} of"
    " the License, or (at your option) any later version."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:"
)
CC = "This work is licensed under a Creative Commons {} 4.0 International License."
NOTICES = [
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", GPL.format(":", ",", 3)),
    ("GPL-2.0", GPL.format(";", ";", 2)),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", f"{BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", CC.format("Attribution")),
    ("CC-BY-SA-4.0", CC.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", CC.format("Attribution-NonCommercial")),
    ("CC0-1.0", "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nCopyright and Related Rights."),
    ("proprietary", "Copyright 2020 A. Company. All rights reserved."),
]


def test_licences_of_official_notices(spark):
    texts = []
    for _, notice in NOTICES:
        texts.append(notice)
        for mark in ["", "# ", " * ", "// "]:
            for width in [30, 70]:
                lines = [x for part in notice.split("\n") for x in textwrap.wrap(part, width) or [""]]
                texts.append("code = 1\n\n" + "\n".join(mark + line for line in lines) + "\n\ncode = 2")
    rows = licences.scan_licences(docs_of(spark, texts + ["This is not the MIT License at all."])).collect()
    found = {r["doc_id"]: r["licences"] for r in rows}
    assert [found[k] for k in range(len(texts))] == [[NOTICES[k // 9][0]] for k in range(len(texts))]
    assert found[len(texts)] == []


FREE = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


def test_licences_in_everyday_wordings(spark):
    wordings = {
        "Licensed under the MIT license (see LICENSE file).": ["MIT"],
        "This project is licensed under the terms of the MIT License - see the LICENSE.md file for details.": ["MIT"],
        "Some text. The software is licensed under the Apache License 2.0.": ["Apache-2.0"],
        "# SPDX-License-Identifier: MIT\nimport x": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\n": ["GPL-2.0"],
        FREE.format("library", "Lesser", "2.1"): ["LGPL-2.1"],
        FREE.format("program", "Affero", "3"): ["AGPL-3.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        # Near misses.
        "This project is not licensed under the MIT license.": [],
        "We compared it with software licensed under the MIT license.": [],
        "Licensed under the MIT license until 2019.": [],
        "SPDX-License-Identifier: MITRE": [],
        "See the LICENSE file for details.": [],
    }
    rows = licences.scan_licences(docs_of(spark, list(wordings))).orderBy("doc_id").collect()
    assert dict(zip(wordings, (r["licences"] for r in rows))) == wordings


def test_columns_may_have_any_name(spark):
    docs = docs_of(spark, [words(0, 30), words(0, 30), None, ""], ["a", "a", None, "b"])
    for name in ("_target", "_copies", "_copy", "row", "size", "toxic", "quality", "score"):
        docs = docs.withColumn(name, F.lit("own"))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {r["_target"] for r in mixed.collect()} == {"own"}
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    toxicity.fit_toxicity(docs, labels)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.filter("text IS NULL OR text = ''").count() == 2
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_chats_keep_the_longest_log(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 2)
    said = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", None), (None, "e")]
    logs = {1: said[:2], 2: said, 3: said[:4], 4: said, 5: said[:1] + [("assistant", "z")]}
    rows = [(c, t, r, x) for c, log in logs.items() for t, (r, x) in enumerate(log)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    found = sorted(chat.format_chats(turns).collect(), key=lambda r: (r["conv_id"], r["part"]))
    assert [(r["conv_id"], r["part"], r["n_turns"], r["n_equal"]) for r in found] == [
        (2, 0, 5, 2), (2, 1, 5, 2), (2, 2, 5, 2), (5, 0, 2, 1),
    ]
    want = "".join(f"<|im_start|>{r or 'unknown'}\n{x or ''}<|im_end|>\n" for r, x in said)
    assert "".join(r["text"] for r in found if r["conv_id"] == 2) == want
    assert chat.format_chats(turns.filter("false")).count() == 0


def made_up_speech(rng, n):
    parts = ["ba", "do", "ke", "mi", "nu", "po", "ra", "se", "ti", "vu"]
    return [" ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(40)) + "." for _ in range(n)]


def test_toxicity_on_held_out_and_disguised_words(spark):
    rng = np.random.default_rng(2)
    texts = made_up_speech(rng, 1_200)
    toxic = [int(k % 4 == 0) for k in range(1_200)]
    insults = ["grumblefex", "snorkwit", "cludgehaz"]
    texts = [f"{t} you {insults[k % 3]} now" if y else t for k, (t, y) in enumerate(zip(texts, toxic))]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(k, y) for k, y in enumerate(toxic) if k < 1_000], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = texts[1_000:] + ["ba do snork*wit ke", "ba s n o r k w i t ke", "", None, "ba do ke"]
    scored = docs_of(spark, new).select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("p"))
    p = [r["p"] for r in sorted(scored.collect(), key=lambda r: r["doc_id"])]
    right = np.mean([(a >= 0.7) == bool(b) for a, b in zip(p, toxic[1_000:])])
    assert right > 0.97
    assert p[200] >= 0.7 and p[201] >= 0.7 and max(p[202:]) < 0.7
    assert toxicity.fit_toxicity(docs, labels.filter("toxic = 0")) is None


def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    good = [int(k % 3 > 0) for k in range(300)]
    texts = [t if y else t.replace(" ", " | ") + "\n#" for t, y in zip(made_up_speech(rng, 300), good)]
    docs = docs_of(spark, texts + [None, ""])
    labels = spark.createDataFrame([(k, y) for k, y in enumerate(good) if k < 150], "doc_id long, quality int")
    rows = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(rows) == 302 and all(0 <= p <= 1 for p in rows.values())
    assert np.mean([(rows[k] > 0.5) == bool(good[k]) for k in range(150, 300)]) > 0.97
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_every_unlabelled_document_takes_part_in_co_training(spark, monkeypatch):
    rng = np.random.default_rng(4)
    good = [k % 2 for k in range(200)]
    texts = [t if y else t.replace(" ", " | ") for t, y in zip(made_up_speech(rng, 200), good)]
    labels = spark.createDataFrame([(k, y) for k, y in enumerate(good) if k < 80], "doc_id long, quality int")
    told = []
    exchange = quality.exchanged_labels

    def watched(views, models, limits):
        everything = [(np.inf, np.inf)] * 2
        told.append((views.count(), [n for n, _, _ in exchange(views, models, everything)]))
        return exchange(views, models, limits)

    monkeypatch.setattr(quality, "exchanged_labels", watched)
    # A rare source without labels, whose good documents carry a mark of their own.
    rare = [t + " zq zq zq zq" for t in made_up_speech(rng, 30)]
    alone = docs_of(spark, texts)
    both = docs_of(spark, texts + rare, ["web"] * 200 + ["rare"] * 30)
    first = {r["doc_id"]: r["score"] for r in quality.score_quality(alone, labels).collect()}
    assert told == [(120, [120, 120])] * quality.ROUNDS
    second = {r["doc_id"]: r["score"] for r in quality.score_quality(both.union(both.limit(1)), labels).collect()}
    assert told[-1][1] == [told[-1][0]] * 2 and told[-1][0] >= 150
    assert any(abs(first[k] - second[k]) > 1e-9 for k in first)


def test_stored_parabola_touches_the_loss():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(60, 3)), np.arange(60) % 2
    plain = linear.fit_logistic(x, y)
    nothing = (np.ones(4), np.zeros(4), np.zeros((4, 4)))
    assert np.allclose(linear.fit_logistic(x, y, beside=nothing), plain)


def test_held_out_fold_is_a_checksum(spark):
    from corpusflow.llm import jobs

    rows = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", jobs._held_out().alias("h"))
    assert all(r["h"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows.collect())
