"""Arrays written by tasks into the shared folder and memory-mapped by others."""

from __future__ import annotations

import mmap
import os
import sys
import tempfile
import uuid
from typing import BinaryIO

import numpy as np
from pyarrow import fs


def arrow_address(folder: str) -> str:
    """The address by which Arrow knows a folder; Hadoop calls ``s3`` ``s3a``."""
    return f"s3{folder[3:]}" if folder.startswith("s3a:") else folder


def mapped(file: BinaryIO, dtype: type) -> np.ndarray:
    """The content of ``file`` as an array in mapped memory, which needs no open file from Python 3.13 on."""
    kept = {"trackfd": False} if sys.version_info >= (3, 13) else {}
    return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **kept), dtype)


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write ``values`` as the file ``name``; a repeated task replaces it with the same content."""
    store, path = fs.FileSystem.from_uri(arrow_address(folder))
    store.create_dir(path)
    unfinished = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).reshape(-1).data)
    store.move(unfinished, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """The array in ``name``, mapped instead of read.

    A folder that is no mounted one, such as an object store's, is copied to an
    unnamed file of the worker first.  Any number of arrays can be mapped at
    once, whatever the limit of open files.
    """
    store, path = fs.FileSystem.from_uri(arrow_address(folder))
    if isinstance(store, fs.LocalFileSystem):
        with open(f"{path}/{name}", "rb") as file:
            return mapped(file, dtype) if os.path.getsize(file.fileno()) else np.zeros(0, dtype)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as given:
        while part := given.read(1 << 24):
            copy.write(part)
        copy.flush()
        return mapped(copy, dtype) if copy.tell() else np.zeros(0, dtype)
