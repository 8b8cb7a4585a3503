"""Helpers for Python tasks: ship the library to executors and read texts in bounded slices."""

from __future__ import annotations

import ctypes
import gc
import io
import sys
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.cluster import MB, Folder

SLICE_BYTES = 2 * MB
SLICE_ROWS = 4096

# Parquet options for megabyte-scale rows of dense binary: small row groups bound reader memory.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * MB),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

T = TypeVar("T")

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_worker_cache: dict[tuple, object] = {}
_task_cache_keys: set[tuple] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, module in _iter_modules(files("tablewright"), "tablewright"):
                archive.writestr(name, module.read_bytes())
        folder = Folder.scratch(spark)
        folder.write_bytes("tablewright-tasks.zip", zip_buffer.getvalue())
        sc.addPyFile((folder / "tablewright-tasks.zip").uri)
        _shipped_app_ids.add(sc.applicationId)


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python worker that a list would start."""
    spark_schema = StructType.fromDDL(schema)
    struct_array = pa.array(rows, pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), spark_schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with this library available on the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(partial(_run_with_cleanup, function), schema)


def map_groups(
    rows: DataFrame,
    by: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``applyInArrow`` with this library available. The caller must bound group sizes."""
    ship_library(rows.sparkSession)
    return rows.groupBy(*by).applyInArrow(lambda group: function(group), schema)


def get_worker_cached(factory: Callable[..., T], *args: Hashable) -> T:
    """Return an object cached across tasks. Workers keep only one, to bound memory across stages."""
    key = (factory, *args)
    if key not in _worker_cache:
        _clear_worker_cache()
        _worker_cache[key] = factory(*args)
    _task_cache_keys.add(key)
    return _worker_cache[key]


def slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, capped by bytes and rows. An oversized text gets its own."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_offset = (end_offsets[start - 1] if start else 0) + SLICE_BYTES
        stop = min(
            max(int(np.searchsorted(end_offsets, max_offset, "right")), start + 1),
            start + SLICE_ROWS,
        )
        yield slice(start, stop)
        start = stop
    _release_free_memory()


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"]):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the element ``offsets`` into an array with one binary value per segment."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class TokenizedWords:
    """A batch of texts, lowercased, split on whitespace and dictionary-encoded.

    Attributes:
        distinct: The unique words, so that Python processes each word only once per slice.
        codes: The index into ``distinct`` of every word of every text, in order.
        bounds: The start offset of each text in ``codes``, plus the final end offset.
    """

    distinct: list[str]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        # Leading or trailing whitespace, or an empty text, produces an empty word.
        empty_idx = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        offsets = word_lists.offsets.to_numpy()
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            np.delete(encoded.indices.to_numpy(), empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _run_with_cleanup(
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run a task, clear the worker cache if the task did not use it, and release free memory."""
    _task_cache_keys.clear()
    yield from function(batches)
    if not _task_cache_keys:
        _clear_worker_cache()
    _release_free_memory()


def _clear_worker_cache() -> None:
    if _worker_cache:
        _worker_cache.clear()
        _task_cache_keys.clear()
        # Caches form reference cycles with their owners, so only a full GC pass frees them.
        gc.collect()
        _release_free_memory()


def _release_free_memory() -> None:
    """Release unused allocator memory to the OS, as it counts against the executor's limit."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _iter_modules(package: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
