"""Helpers for running NumPy code on executors over size-limited batches of whole documents."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillproof.functions.text import named
from tillproof.storage.filesystem import TempDirectory
from tillproof.storage.scratch import get_checkpoint_dir

_ARROW_BATCH_BYTES = 3 * 2**20
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = weakref.WeakSet()
_distribution_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors and set a small Arrow batch size, unless one is already configured."""
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _ARROW_BATCH_BYTES)


def release_freed_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks.

    Also switch Arrow to the system allocator, so Arrow and NumPy can reuse each other's freed memory.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors even if it is installed only on the driver."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for path in (*package_dir.rglob("*.py"), *package_dir.rglob("*.toml")):
                    archive.writestr(
                        path.relative_to(package_dir.parent).as_posix(),
                        path.read_bytes(),
                    )
            zip_path = (
                TempDirectory(spark, get_checkpoint_dir(spark))
                / f"{package_dir.name}-modules.zip"
            )
            zip_path.publish_bytes(zip_buffer.getvalue())
            spark.sparkContext.addPyFile(zip_path.uri())
        _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on executors first."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        yield from func(batches)
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def text_or_empty(column: str) -> Column:
    return coalesce(named(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        named(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` within the byte and row limits. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds at most about ``max_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch["text"], max_bytes)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def get_values_and_offsets(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes as a flat ``dtype`` array, along with each value's offset into it."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
