"""Streaming file I/O on shared storage from within tasks, for cases that Spark's readers and writers do not cover.

The storage must be supported by Arrow: a mounted folder, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/*", "/", address)
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", address), safe=":/@")
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to the target path on success.

    A task that fails midway leaves only a hidden temporary file that readers ignore, and its retry overwrites
    any files that the first attempt completed.
    """
    file_system, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
