"""Binary files on shared storage, written and read inside Spark tasks."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; a plain path is a local one."""
    if "://" in path or path.startswith("file:"):
        if path.startswith("file:/") and not path.startswith("file://"):
            path = "file://" + path[len("file:") :]
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def create(folder: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` with a name no other attempt of a task uses.

    Readers take the names from a table that Spark commits, so what a failed
    or repeated attempt leaves behind is never read.
    """
    path = f"{folder}/{prefix}-{uuid.uuid4().hex}{suffix}"
    system, where = _at(path)
    system.create_dir(where.rsplit("/", 1)[0], recursive=True)
    return path, system.open_output_stream(where, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A file that can be read at any offset."""
    system, where = _at(path)
    return system.open_input_file(where)
