"""Whole files on shared storage, opened inside tasks.

Spark's writers choose their own file names and formats. Where a job needs files of
a given name or layout, tasks read and write them here, on whatever file system the
scheme of the path names.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs

# Hadoop's names of schemes that Arrow knows by another one.
_SCHEMES = {"s3a:": "s3:", "s3n:": "s3:", "wasbs:": "abfss:"}


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path there."""
    scheme = path.split("/", 1)[0]
    if scheme == "file:":
        path = "/" + path.removeprefix("file:").lstrip("/")
    elif scheme in _SCHEMES:
        path = _SCHEMES[scheme] + path.removeprefix(scheme)
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    files, place = file_system(path)
    files.create_dir(place, recursive=True)


def write_file(path: str, content: bytes) -> None:
    """Writes one file whole: it appears, or replaces an older one, when it is complete.

    HDFS does not replace files, so there a name can be written only once.
    """
    files, place = file_system(path)
    part = f"{place}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(part) as out:
        out.write(content)
    files.move(part, place)


def open_file(path: str) -> pa.NativeFile:
    """A file opened for reads at any offset."""
    files, place = file_system(path)
    return files.open_input_file(place)


def read_file(path: str) -> pa.Buffer:
    with open_file(path) as file:
        return file.read_buffer()


def list_folder(path: str) -> list[fs.FileInfo]:
    """What lies directly in a folder, by name; nothing if there is no such folder."""
    files, place = file_system(path)
    found = files.get_file_info(fs.FileSelector(place, allow_not_found=True))
    return sorted(found, key=lambda info: info.base_name)


def remove_folder(path: str) -> None:
    """Removes a folder with all it holds. Callers pass only folders that they made."""
    files, place = file_system(path)
    files.delete_dir(place)
