"""Batch and streaming I/O for plain Parquet and CSV directories."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from condolake.sources.filesystem import Location, ScratchFolder

# The commit log directory of Spark's file sink.
SINK_LOG = "_spark_metadata"
# Hidden sibling directories for a table's staged writes and previous versions.
PENDING, REPLACED = "_pending", "_replaced"

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
_CSV_DIALECT = {"header": "false", "quote": '"', "escape": '"', "lineSep": "\n"}


class LostCheckpointError(RuntimeError):
    """Raised when a stream has existing output but its checkpoint is missing."""


def require_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Raise :class:`LostCheckpointError` if ``output`` has data but ``checkpoint`` has no offsets.

    A new stream restarts its batch IDs at zero. Spark's file sink would silently skip those
    batches as already committed, and aggregations would double-count their messages.
    """
    has_output = (Location(spark, output) / "[^_.]*").count_matches() > 0
    if has_output and not (Location(spark, checkpoint) / "offsets").names():
        raise LostCheckpointError(
            f"{output} cannot be continued: {checkpoint} has no offsets"
        )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and return a DataFrame that reads the result.

    The data is staged and swapped in when complete, so a failure leaves the previous version
    intact. That version is then deleted if this run wrote it; otherwise it is left in the
    sibling ``_replaced`` directory for a retention job to clean up.

    Raises:
        FileExistsError: If the path contains anything other than a Parquet table. This prevents
            an incorrect path from overwriting unrelated data.
    """
    spark = rows.sparkSession
    folder = Location(spark, path)
    table_files = folder / "{*.parquet,_*,.*}"
    if folder.is_file() or (folder / "*").count_matches() > table_files.count_matches():
        raise FileExistsError(
            f"refusing to replace {path}: it is not just a Parquet table"
        )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    with staging_folder(folder.parent) as staging:
        writer.parquet(staging.path)
        _swap_in(staging, folder)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique hidden staging path under ``parent`` and delete any leftovers on exit."""
    scratch_dir = ScratchFolder(
        parent.spark, f"{parent.path}/{PENDING}/{uuid.uuid4().hex}"
    )
    try:
        yield scratch_dir / "rows"
    finally:
        scratch_dir.remove()


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite only the ``<column>=<value>`` partitions present in ``rows``.

    Spark stages the new partitions and commits them once all tasks have succeeded, so
    ``rows`` may be read from the same table.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def append_parquet(
    stream: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Configure Spark's exactly-once file sink. Readers of ``path`` see only committed batches."""
    writer = (
        stream.writeStream.format("parquet").outputMode("append").option("path", path)
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV without a header. Strings round-trip exactly through :func:`read_csv`."""
    writer = rows.write.options(**_CSV_DIALECT)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the files written by :func:`write_csv` under ``path``."""
    # Spark reads "" as null unless nullValue is set to a different string.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        path, multiLine=True, nullValue=null_sentinel, recursiveFileLookup=True
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **limits: int | None
) -> DataFrame:
    """Stream rows from a single Parquet file, or from all files arriving under a directory."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true",
        # By default, Spark silently skips files more than a week older than the newest file.
        maxFileAge="36500d",
        **{name: limit for name, limit in limits.items() if limit is not None},
    )
    if Location(spark, path).is_file():
        # Spark can only stream a single file if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _swap_in(staging: Location, folder: Location) -> None:
    backup = folder.parent / f"{REPLACED}/{folder.name}-{uuid.uuid4().hex}"
    if folder.exists():
        folder.move_to(backup)
    try:
        staging.publish_as(folder)
    finally:
        if backup.exists() and not folder.exists():
            backup.move_to(folder)
    backup.discard_if_own()
