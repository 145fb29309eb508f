"""Read and write Arrow IPC stream files from tasks, in a folder shared by all executors.

Each task attempt writes to a unique file name and emits that name as a row. Spark keeps the output
of only one successful attempt, so a partial file left by a lost executor is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    scheme = urlparse(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), str(
            Path(uri.removeprefix("file:")).absolute()
        )
    return fs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )


@contextmanager
def new_stream_file(
    folder: str, stem: str, schema: pa.Schema
) -> Iterator[tuple[str, pa.RecordBatchStreamWriter]]:
    """Create a uniquely named file in ``folder`` and yield its name and a record batch writer."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{stem}-{uuid.uuid4().hex}.arrows"
    with filesystem.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        yield name, writer


def open_stream_file(folder: str, name: str) -> pa.RecordBatchStreamReader:
    """Open a record batch reader for a file. Locally mounted files are memory-mapped instead of copied."""
    filesystem, path = resolve_filesystem(folder)
    return pa.ipc.open_stream(filesystem.open_input_file(f"{path}/{name}"))


def write_block(folder: str, table: pa.Table) -> str:
    """Write an Arrow table to a new file and return the file name."""
    with new_stream_file(folder, "block", table.schema) as (name, writer):
        writer.write_table(table.combine_chunks())
    return name


def read_block(folder: str, name: str) -> pa.Table:
    """Read an Arrow table written by :func:`write_block`."""
    return open_stream_file(folder, name).read_all()


def write_arrays(folder: str, arrays: Mapping[str, np.ndarray]) -> str:
    """Write arrays, which may differ in length, to a new file and return the file name."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return write_block(folder, pa.table(columns))


def read_arrays(folder: str, name: str) -> list[np.ndarray]:
    """Return the arrays written by :func:`write_arrays`, read-only and in their original order."""
    return [column[0].values.to_numpy() for column in read_block(folder, name).columns]
