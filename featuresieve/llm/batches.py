"""Helpers for running NumPy and Arrow code on batches of rows inside Spark tasks."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featuresieve.sources.files import qualify_path, write_bytes
from featuresieve.sources.workspace import make_unique_path

# Intermediate arrays are tens of times larger than the text, so batches are sliced to this size.
SLICE_BYTES = 1 << 20

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package as a zip file so executors can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for name, source in _iter_source_files(
                resources.files("featuresieve"), "featuresieve"
            ):
                zip_file.writestr(name, source)
        path = f"{make_unique_path(spark, 'library')}/featuresieve-{uuid.uuid4().hex[:8]}.zip"
        write_bytes(spark, path, archive.getvalue())
        sc.addPyFile(qualify_path(spark, path))
        _shipped_contexts.add(sc)


def _iter_source_files(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def make_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``batch_fn``, which yields each batch's results in ordered chunks."""
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from batch_fn(batch)

    return F.arrow_udf(process_batches, return_type)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on about ``SLICE_BYTES`` of text at a time."""
    return make_batch_udf(
        spark, lambda texts: map(batch_fn, slice_by_bytes(texts)), return_type
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts. A text over ``max_bytes`` gets its own slice."""
    _, offsets = to_byte_buffers(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(value_type, len(offsets) - 1, buffers)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def prefix_sums(values) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(prefix_sums(values)[offsets])
