"""Files in shared storage, as tasks read and write them: on a mounted disk, HDFS, S3 or GCS."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def unique_name(label: str, suffix: str) -> str:
    """A name that no other attempt of a task takes. Only the attempt that succeeds gets its file listed."""
    return f"{label}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    system, path = _resolve_filesystem(uri)
    system.create_dir(path.rpartition("/")[0])
    return system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def write_atomically(uri: str, content: bytes) -> None:
    """Make a file appear at once. Every attempt of a task must give the same content for the same name."""
    draft = unique_name(uri, ".draft")
    with create(draft) as file:
        file.write(content)
    system, path = _resolve_filesystem(uri)
    system.move(_resolve_filesystem(draft)[1], path)


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file for random access. It is memory-mapped if its storage is mounted, and fetched otherwise."""
    system, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(system, fs.LocalFileSystem)
        else system.open_input_file(path)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
