from corpusflow.sources import storage


def test_files_are_replaced_whole(tmp_path):
    folder = f"file:{tmp_path}/made/here"
    storage.make_folder(folder)
    for content in (b"first", b"", b"second"):
        storage.write_file(f"{folder}/name", content)
        assert storage.read_file(f"{folder}/name").to_pybytes() == content
    assert storage.read_file(f"{tmp_path}/made/here/name").to_pybytes() == b"second"
    assert [p.name for p in (tmp_path / "made/here").iterdir()] == ["name"]


def test_hadoop_schemes_lead_to_the_same_store():
    assert storage.file_system("file:///a/b")[1] == storage.file_system("/a/b")[1] == "/a/b"
