"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import os
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from driftgate.functions.text import quote_name
from driftgate.session import new_work_folder
from driftgate.sources.files import FileSystem

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time. Derived arrays are tens of times larger.
SLICE_BYTES = 3 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was loaded from an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = f"{new_work_folder(spark, 'library')}.zip"
    FileSystem(spark, path).create(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col(quote_name(name))


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(named(name).cast("string"))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty and dropping rows with null IDs."""
    doc_id = named(id_column).cast("long").alias("doc_id")
    text = coalesce(named(text_column).cast("string"), lit("")).alias("text")
    return docs.select(doc_id, text).filter("doc_id IS NOT NULL")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        return func(batches)

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that returns one result per input string or list."""
    ship_library(spark)

    def apply_in_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for values in arrays:
            yield from map(func, slice_by_bytes(values, values))

    return arrow_udf(apply_in_slices, return_type)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused workers would retain from earlier operators."""
    pa.default_memory_pool().release_unused()


def slice_by_bytes[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, values: pa.Array
) -> Iterator[Rows]:
    """Split ``rows`` into slices holding at most ``SLICE_BYTES`` of ``values`` plus one row."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts, counts = find_runs(slice_ids)
    for start, count in zip(starts.tolist(), counts.tolist()):
        yield rows.slice(start, count)


def slice_text_batches(batches: Batches, column: str = "text") -> Batches:
    """Split each batch into slices based on the byte size of a text column."""
    for batch in batches:
        yield from slice_by_bytes(batch, batch[column])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` over all pairs."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as flat bytes and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from flat bytes and ``offsets`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def unpack_lists(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and offsets of a list array. Nulls are treated as empty."""
    return values.flatten(), counts_to_offsets(
        pc.list_value_length(values).fill_null(0).to_numpy()
    )


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared storage path or URI to a filesystem and path for use inside a task."""
    if location.startswith("file:") or "://" not in location:
        path = location.removeprefix("file://").removeprefix("file:")
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
