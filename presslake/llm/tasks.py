"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from presslake.sources.files import TemporaryFolder
from presslake.sources.scratch import shared_folder

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 2 << 20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package in case the executors lack it."""
    send_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


@cache
def send_package(context: SparkContext) -> None:
    """Distribute this package's source to the executors, once per application."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    spark = SparkSession.active()
    zip_path = (
        TemporaryFolder(spark, shared_folder(spark)) / f"{_PACKAGE_DIR.name}-source.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each within ``limit`` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def slice_batches(batches: Batches, column: str) -> Batches:
    """Split batches into slices that each hold about 2 MB of the given string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_by_size(sizes, _SLICE_BYTES):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets of their boundaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at arbitrary offsets without copying it. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
