"""Helpers for tasks to read and write files on shared storage by fully qualified URI."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so `uri` never holds a partial write."""
    file_system, path = FileSystem.from_uri(uri)
    parent_dir = posixpath.dirname(path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a locally mounted file system."""
    file_system, path = FileSystem.from_uri(uri)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def read_buffer(uri: str) -> pa.Buffer:
    """Read a whole file into a buffer; the read is zero-copy if the file can be memory-mapped."""
    with open_file(uri) as file:
        return file.read_buffer()
