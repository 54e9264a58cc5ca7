"""Utilities for running this package's NumPy and Arrow code inside Spark tasks.

Python workers are reused across tasks, and Arrow's allocator retains freed memory. To keep idle
workers from holding their peak allocation indefinitely, unused memory is released after every
Arrow UDF batch and after every ``mapInArrow`` partition.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import condolake
from condolake.runtime import new_scratch_path
from condolake.sources.filesystem import ScratchFolder

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those that start later."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(condolake.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = ScratchFolder(spark, new_scratch_path(spark, "code"))
    folder.remove_on_exit()
    target = folder / f"{folder.name}.zip"
    target.write_bytes(archive.getvalue())
    sc.addPyFile(target.path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to one Arrow batch of values at a time.

    The UDF returns a whole batch at once, and both the JVM and Python hold its input and output
    in memory. Spark's default batch size of 64 MiB is too large for that, so a lower limit is set
    on the session unless one is already configured.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def process_batch(values: pa.Array) -> pa.Array:
        result = func(values)
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, return_type)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each totaling at most ``limit`` plus its first item's size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Group whole texts into chunks of about ``max_bytes``, replacing nulls with empty strings."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    return (
        texts[chunk]
        for chunk in slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def index_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count pair."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
