import os
import tempfile

import pandas as pd

from corpusflow.plans.common import decoded_files
from corpusflow.sources import files, stores


def test_folder_scan_lists_written_files_not_recursively(spark, sf001):
    target = os.path.join(tempfile.mkdtemp(prefix="folder-test-"), "docs")
    docs = stores.latest_per_name(decoded_files(spark, sf001))
    stores.write_text_folder(docs, target)
    os.makedirs(os.path.join(target, "nested"))
    with open(os.path.join(target, "nested", "inner.txt"), "w") as handle:
        handle.write("not listed")  # made up for the test
    written = {r[0]: r[1] for r in docs.select("filename", "text").collect()}
    scanned = files.scan_text_folder(spark, target, "*.txt")
    got = {
        r["filename"]: bytes(r["content"]).decode("utf-8")
        for r in scanned.collect()
    }
    non_empty = {k: v for k, v in written.items() if v and not k.startswith(("_", "."))}
    assert got == non_empty
    assert "inner.txt" not in got
    back = {r[0]: r[1] for r in stores.read_text_folder(spark, target).collect()}
    assert back == written


def test_readers_hold_the_text_of_few_files(tmp_path):
    names = [f"{i}.txt" for i in range(2 * stores.FILES_HELD + 5)]
    for name in names:
        (tmp_path / name).write_text(f"text of {name}")  # made up for the test
    parts = list(stores.with_texts(iter([pd.DataFrame({"filename": names})]), str(tmp_path)))
    assert max(map(len, parts)) <= stores.FILES_HELD
    back = pd.concat(parts)
    assert list(zip(back["filename"], back["text"])) == [(n, f"text of {n}") for n in names]
