"""Utilities for processing Arrow batches with NumPy inside Spark tasks.

Variable-length rows are stored as a flat ``values`` array plus an offsets array, ``bounds``. Row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Approximate text chunk size, chosen so that working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that byte limits also cap the number of empty rows.
ROW_BYTES = 64
VECTOR_PART = 1 << 14

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless one is already configured. Does not affect results.

    Spark's default suits narrow rows. With text, each task would hold several off-heap copies of up to 64 MB.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and C allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(
    step: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a batch transform to release unused memory before and after it runs.

    Python workers are reused across tasks, so memory they retain counts towards executor memory in all later jobs.
    """

    def wrapper(batches: Batches) -> Batches:
        release_memory()
        yield from step(batches)
        release_memory()

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[get_run_offsets(values)[:-1]]


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sum of each row's values, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spans_to_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand each span to the indices ``start`` through ``start + length - 1`` and concatenate them."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def concat_row_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``(values, offsets)`` chunks into a single ``(values, offsets)`` pair."""
    values, offsets = zip(*chunks)
    return np.concatenate(values), lengths_to_offsets(
        np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each row's values into a single binary value that is opaque to Spark."""
    byte_offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Deserialize the output of :func:`pack` into a flat array, in row order."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def get_row_byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return each row's size in bytes, including overhead, for sizing chunks and shards."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield batch slices whose ``text`` column exceeds ``chunk_bytes`` by at most one row."""
    for batch in batches:
        for start, end in pairwise(
            get_run_offsets(
                lengths_to_offsets(get_row_byte_sizes(batch["text"]))[:-1]
                // chunk_bytes
            )
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Batches, key: str, max_bytes: float = np.inf
) -> Iterator[pa.Table]:
    """Yield groups from batches sorted by the integer column ``key``. Groups over ``max_bytes`` may be split."""
    buffer, current_key, buffered_bytes = [], None, 0
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(get_run_offsets(keys)):
            if buffer and (keys[start] != current_key or buffered_bytes > max_bytes):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch.slice(start, end - start))
            current_key = keys[start]
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def sum_partition_vectors(
    rows: DataFrame, vector_fn: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum one vector per partition. Executors reduce it in segments, so the driver collects only ``length`` values."""
    offsets = np.append(np.arange(0, length, VECTOR_PART), length)

    def emit_segments(batches: Batches) -> Batches:
        yield pa.record_batch(
            {
                "first": offsets[:-1],
                "values": pack(vector_fn(batches).astype(float), offsets),
            }
        )

    def sum_segments(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["first"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_buffer())
        for start, values in sums.items():
            yield pa.record_batch({"first": [start], "values": [values.tobytes()]})

    schema = "first long, values binary"
    segments = (
        rows.mapInArrow(emit_segments, schema)
        .repartition("first")
        .mapInArrow(sum_segments, schema)
        .toArrow()
    )
    return (
        unpack(segments.sort_by("first")["values"], float)
        if segments.num_rows
        else np.zeros(length)
    )
