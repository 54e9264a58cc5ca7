"""Hard deletion of every stored version of given rows from the append-only layers.

Erasure is the only job that modifies history in place, because the rows must be physically
deleted. It rewrites only the affected files. Each is replaced atomically under the same name,
so readers and incremental jobs do not treat it as a new file, and a failed erasure is safe to
retry. Stop the table's other writers while it runs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from condolake.model import FLAT_FEED, Feed, Table
from condolake.operators.frames import constant_rows
from condolake.operators.skew import skew_aware_join
from condolake.runtime import run_concurrently, materialize, scratch_scope
from condolake.sources.append_log import BATCH_PREFIX, AppendLog
from condolake.sources.filesystem import Location
from condolake.sources.folders import SINK_LOG, staging_folder
from condolake.sources.lake import Lake

logger = logging.getLogger(__name__)

_FILES_PER_STEP = 10_000


class IncompleteErasureError(RuntimeError):
    """A file still contains an erased row, most likely because of a concurrent writer."""


def erase_rows(
    lake: Lake, table: Table, ids: DataFrame, feed: Feed = FLAT_FEED
) -> None:
    """Erase the rows whose key is in ``ids`` from the raw table, its typed copy and snapshots.

    Superseded, uncommitted and unfinished files are also purged, as far as they are readable.
    """
    spark = ids.sparkSession
    snapshot_folder = f"{lake.snapshots}/{feed.folder(table)}"
    folders = [
        lake.raw_table(table, feed),
        lake.typed_table(table, feed),
        snapshot_folder,
    ]
    with scratch_scope(spark):
        ids_to_erase = materialize(ids.select(col(table.key).cast("bigint")).distinct())
        run_concurrently(
            spark, lambda folder: erase_from_folder(folder, ids_to_erase), folders
        )


def erase_from_folder(folder: str, ids: DataFrame) -> None:
    """Erase matching rows from all Parquet files of a table and verify that none remain.

    Args:
        ids: A single deduplicated ``bigint`` column with the same name as the table's key.
    """
    log = AppendLog(ids.sparkSession, folder)
    contents = log.contents()
    visible_paths = {name: f"{log.folder.path}/{name}" for name in log.visible_names()}
    # Files that predate the log may have different column types, so rewrite them separately.
    legacy_paths = {
        path
        for name, path in visible_paths.items()
        if not name.startswith(BATCH_PREFIX)
    }
    managed_paths = {
        *visible_paths.values(),
        *contents.generations,
        *log.superseded(),
    } - legacy_paths
    uncommitted_paths = set(log.unfinished())
    if (log.folder / SINK_LOG).exists():
        committed_paths = {
            visible_paths.get(path.rpartition("/")[2])
            for path in log.committed_by_sink()
        }
        legacy_paths, uncommitted_paths = (
            legacy_paths & committed_paths,
            uncommitted_paths | (legacy_paths - committed_paths),
        )
    for paths in (managed_paths, legacy_paths):
        _erase_from_paths(log.folder, sorted(paths), ids, tolerant=False)
    for path in sorted(uncommitted_paths):
        _erase_from_paths(log.folder, [path], ids, tolerant=True)


def _erase_from_paths(
    folder: Location, paths: Sequence[str], ids: DataFrame, tolerant: bool
) -> None:
    """Erase the rows matching ``ids`` from the files under ``paths``.

    With ``tolerant``, files truncated by a crashed writer are logged and skipped.
    """

    def read_parquet(paths: Sequence[str]) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "mergeSchema": True,
            "ignoreCorruptFiles": tolerant,
        }
        return folder.spark.read.options(**options).parquet(*paths)

    if not paths:
        return
    try:
        df = read_parquet(paths)
    except AnalysisException:
        if not tolerant:
            raise
        logger.warning(
            "%s cannot be read and may still hold erased rows", ", ".join(paths)
        )
        return
    affected_files = _find_files_with_ids(df, ids)
    for start in range(0, len(affected_files), _FILES_PER_STEP):
        files = affected_files[start : start + _FILES_PER_STEP]
        logger.info("revising %d files in %s", len(files), folder.path)
        _rewrite_files(
            folder,
            files,
            _filter_by_ids(read_parquet([*map(unquote, files)]), ids, "left_anti"),
        )
    if affected_files and (
        remaining_files := _find_files_with_ids(read_parquet(paths), ids)
    ):
        raise IncompleteErasureError(f"{remaining_files[0]} still holds an erased row")


def _filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join with ``ids``, returning each record as ``row`` with its source ``file``."""
    (key,) = ids.columns
    rows_with_metadata = df.select(
        struct("*").alias("row"),
        col(key).cast("bigint"),
        col("_metadata.file_path").alias("file"),
        "_metadata.row_index",
    )
    return skew_aware_join(rows_with_metadata, ids, [key], how, spread_by=["row_index"])


def _find_files_with_ids(df: DataFrame, ids: DataFrame) -> list[str]:
    files = _filter_by_ids(df, ids, "left_semi").select("file").distinct()
    return sorted(row.file for row in files.collect())


def _rewrite_files(
    folder: Location, files: Sequence[str], retained_df: DataFrame
) -> None:
    """Write each file's retained rows to a single staging file, then replace the original."""
    spark = folder.spark
    indexed_files = (
        {"file": file, "number": index} for index, file in enumerate(files)
    )
    file_index_df = broadcast(
        constant_rows(spark, indexed_files, "file string, number int")
    )
    rows = retained_df.join(file_index_df, "file").selectExpr(
        "row.*", "number AS revised_file"
    )
    with staging_folder(folder) as staging:
        rows.repartition("revised_file").write.option("maxRecordsPerFile", 0).parquet(
            staging.path, partitionBy="revised_file"
        )
        for index, file in enumerate(files):
            partition_folder = staging / f"revised_file={index}"
            if not partition_folder.exists():
                rows.drop("revised_file").limit(0).write.parquet(partition_folder.path)
            (name,) = [
                name for name in partition_folder.names() if name.endswith(".parquet")
            ]
            Location(spark, unquote(file)).update_from(partition_folder / name)
