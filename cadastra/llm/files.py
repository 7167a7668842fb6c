"""Binary files in the folder that all executors share."""

from __future__ import annotations

import contextlib
import functools
import os
import shutil
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":" in uri else f"file://{os.path.abspath(uri)}")


def make_folder(uri: str) -> None:
    store, path = _located(uri)
    store.create_dir(path, recursive=True)


@contextlib.contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A stream to a file that gets its name only when it is complete, so that readers and
    repeated tasks never meet half a file."""
    store, path = _located(uri)
    draft = f"{path}.{os.getpid()}.{os.urandom(4).hex()}"
    with store.open_output_stream(draft) as stream:
        yield stream
    store.move(draft, path)


def publish(uri: str, data: np.ndarray) -> None:
    with new_file(uri) as stream:
        stream.write(np.ascontiguousarray(data))


@functools.lru_cache(maxsize=4096)
def mapped(uri: str) -> pa.Buffer:
    """A file's bytes, memory-mapped.  A file in a remote store is first copied to the
    worker's temporary folder, where it takes up space only while it is in use."""
    store, path = _located(uri)
    if isinstance(store, fs.LocalFileSystem):
        if not os.path.getsize(path):
            return pa.py_buffer(b"")
        return pa.memory_map(path).read_buffer()
    with tempfile.NamedTemporaryFile() as copy:
        with store.open_input_stream(path) as stream:
            shutil.copyfileobj(stream, copy)
        copy.flush()
        return pa.memory_map(copy.name).read_buffer() if copy.tell() else pa.py_buffer(b"")


def mapped_array(uri: str, dtype) -> np.ndarray:
    return np.frombuffer(mapped(uri), dtype)


def files_in(uri: str, ending: str) -> list[str]:
    """The files of a folder whose names have an ending, in order."""
    store, path = _located(uri)
    names = sorted(f.base_name for f in store.get_file_info(fs.FileSelector(path)) if f.base_name.endswith(ending))
    return [f"{uri}/{name}" for name in names]


def open_file(uri: str) -> pa.NativeFile:
    store, path = _located(uri)
    return store.open_input_file(path)
