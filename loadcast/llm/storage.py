"""Intermediate tables and raw binary files in the shared checkpoint folder."""

from __future__ import annotations

import mmap
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from loadcast.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder once and read back.

    Later jobs, and executors that replace lost ones, read the files instead of
    running the Python steps again.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _place(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def write_file(folder: str, parts: Iterable) -> str:
    """Write buffers to a new file in ``folder``, as they come, and return its path.

    Every attempt of a task has a file of its own; readers take the paths that
    successful attempts returned, so retried tasks do no harm.
    """
    system, base = _place(folder)
    system.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}.bin"
    with system.open_output_stream(f"{base}/{name}") as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{name}"


def map_file(path: str) -> memoryview:
    """The file memory-mapped; from a remote store, an unnamed local copy of it is."""
    system, at = _place(path)
    if isinstance(system, fs.LocalFileSystem):
        with open(at, "rb") as f:
            return memoryview(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))
    with tempfile.TemporaryFile() as f, system.open_input_stream(at) as source:
        while chunk := source.read(1 << 24):
            f.write(chunk)
        f.flush()
        return memoryview(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))


def text_groups(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Arrow batches cut so that each holds about ``most`` bytes of ``text``, one row at least.

    The texts come as UTF-8 bytes, null as empty, so memory is bounded by the
    longest single text.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text"))
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
            part = texts.slice(at, end - at)
            kind = pa.large_binary() if pa.types.is_large_string(part.type) else pa.binary()
            yield batch.slice(at, end - at), [t or b"" for t in part.cast(kind).to_pylist()]
            at = end
