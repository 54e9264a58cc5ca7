"""A Parquet table with exactly-once appends from multiple batch and streaming jobs.

Spark's file sink is unsuitable here: its commit log hides files from other writers, and after
a checkpoint is lost it skips new batches as already committed. Instead, each batch is written
to a hidden staging directory and then renamed into place::

    <table>/batch=<name>/          one per append; idempotent by batch name
    <table>/*.parquet              legacy files, which remain readable
    <table>/_generations/<n>/      a rewrite that supersedes the entries in its manifest
    <table>/_pending/              uncommitted writes, never read

Like Spark's own checkpoints, this requires a file system with atomic directory renames.
:meth:`AppendLog.superseded` lists the paths made obsolete by a rewrite.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from condolake.operators.frames import empty_dataframe, union_all
from condolake.sources.batch_names import BatchNames
from condolake.sources.filesystem import Location
from condolake.sources.folders import PENDING, REPLACED, SINK_LOG, staging_folder

BATCH_PREFIX = "batch="
_GENERATIONS = "_generations"
_COVERED_MANIFEST = "_covered.json"
_FILE_COUNT = "_file_count"


class MissingRowsError(RuntimeError):
    """Raised when committed files are missing from a log and no rewrite supersedes them."""


@dataclass(frozen=True)
class LogSnapshot:
    """A point-in-time listing of a log's contents.

    Attributes:
        generations: Paths of the log's rewrites, oldest first. Only the latest is read.
        live: Names of the entries that are read in addition to the latest generation.
        covered: Names of the superseded entries that are still in storage.
        absorbed: Names of all superseded entries, including deleted ones.
    """

    generations: list[str]
    live: list[str]
    covered: list[str]
    absorbed: BatchNames

    def __bool__(self) -> bool:
        return bool(self.generations or self.live)


class AppendLog:
    """An append log in ``folder``. If ``schema`` is omitted, the file schemas are merged."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.schema = schema

    def contents(self) -> LogSnapshot:
        generations = self._paths_in(_GENERATIONS)
        superseded_names = self._absorbed_by(generations)
        entries = self._entries()
        return LogSnapshot(
            generations,
            live=[name for name in entries if name not in superseded_names],
            covered=[name for name in entries if name in superseded_names],
            absorbed=superseded_names,
        )

    def read(self, snapshot: LogSnapshot | None = None) -> DataFrame:
        """Read all committed rows, as of ``snapshot`` if one is given."""
        snapshot = self.contents() if snapshot is None else snapshot
        return self.read_entries(snapshot.live, snapshot.generations[-1:])

    def read_entries(
        self, names: Sequence[str], generations: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given entries and generations. Legacy files may have narrower types."""
        batch_paths = [
            self._path(name) for name in names if name.startswith(BATCH_PREFIX)
        ]
        legacy_paths = [
            self._path(name) for name in names if not name.startswith(BATCH_PREFIX)
        ]
        if SINK_LOG in names:
            legacy_paths = self.committed_by_sink()
        dfs = [
            self._scan(paths)
            for paths in ([*batch_paths, *generations], legacy_paths)
            if paths
        ]
        if not dfs and self.schema is None:
            raise FileNotFoundError(f"no data in {self.folder.path}")
        return union_all(dfs or [empty_dataframe(self.spark, self.schema)])

    def has(self, batch_name: str) -> bool:
        """Return whether the batch was committed, even if its directory was later deleted."""
        name = f"{BATCH_PREFIX}{batch_name}"
        is_stored = (self.folder / name).exists()
        return is_stored or name in self._absorbed_by(self._paths_in(_GENERATIONS))

    def count_batches(self) -> int:
        return (self.folder / f"{BATCH_PREFIX}*").count_matches()

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append ``df``, unless ``batch_name`` is already committed."""
        self.append_files(df.write.parquet, batch_name)

    def append_files(
        self, write: Callable[[str], None], batch_name: str | None = None
    ) -> None:
        """Append the files produced by ``write``, unless ``batch_name`` is already committed."""
        batch_name = batch_name or f"load-{uuid.uuid4().hex}"
        if not re.fullmatch(r"[\w.-]+", batch_name, re.ASCII):
            raise ValueError(
                f"a batch name must be usable as a folder name: {batch_name!r}"
            )
        if not self.has(batch_name):
            with staging_folder(self.folder) as staging:
                write(staging.path)
                staging.publish_as(self.folder / f"{BATCH_PREFIX}{batch_name}")

    def rewrite(self, snapshot: LogSnapshot, write: Callable[[str], None]) -> str:
        """Replace ``snapshot`` with a new generation produced by ``write`` and return its path.

        The commit is atomic and is skipped if ``write`` raises. Batches appended after
        ``snapshot`` was taken stay live. Do not run concurrent rewrites of the same log.
        """
        self._confirm_generation(snapshot)
        number = (
            int(snapshot.generations[-1].rpartition("/")[2]) + 1
            if snapshot.generations
            else 1
        )
        target = self.folder / f"{_GENERATIONS}/{number:010d}"
        with staging_folder(self.folder) as staging:
            write(staging.path)
            (staging / _COVERED_MANIFEST).write_text(
                snapshot.absorbed.adding(snapshot.live).to_json()
            )
            (staging / _FILE_COUNT).write_text(str(staging.count_files() + 1))
            staging.publish_as(target)
        return target.path

    def confirm_complete(self, snapshot: LogSnapshot, needless: BatchNames) -> None:
        """Raise :class:`MissingRowsError` if data is missing, ignoring batches in ``needless``.

        Data loss is detected as a gap in a stream's batch IDs or a generation with missing files.
        """
        if not snapshot.absorbed <= needless:
            self._confirm_generation(snapshot)
        gap = (needless | snapshot.absorbed).adding(snapshot.live).first_gap()
        if gap:
            raise MissingRowsError(
                f"{self._path(gap)} is gone, and nothing stands in for it"
            )

    def superseded(self) -> list[str]:
        """Return the obsolete paths that new readers no longer use.

        A retention job may delete them once active readers have finished.
        """
        snapshot = self.contents()
        names = snapshot.covered
        if SINK_LOG in names:
            # Keep the sink's commit log; without it, uncommitted files would become visible.
            names = [name for name in self.visible_names() if name not in snapshot.live]
        return [
            *map(self._path, names),
            *snapshot.generations[:-1],
            *self._paths_in(REPLACED),
        ]

    def discard_superseded(self) -> list[str]:
        """Delete the :meth:`superseded` paths written by this run and return the rest."""
        return [
            p for p in self.superseded() if not Location(self.spark, p).discard_if_own()
        ]

    def unfinished(self) -> list[str]:
        """Return the staging paths of writes that are in progress or orphaned by a crash."""
        return self._paths_in(PENDING)

    def committed_by_sink(self) -> list[str]:
        """List the files in the sink's commit log. Its file sizes are stale after an erasure."""
        file_uris = (
            self.spark.read.schema("unread int").parquet(self.folder.path).inputFiles()
        )
        return [unquote(uri) for uri in file_uris]

    def visible_names(self) -> list[str]:
        """List all batches and top-level data files, including superseded or uncommitted ones."""
        return [name for name in self.folder.names() if not name.startswith(("_", "."))]

    def _entries(self) -> list[str]:
        names = self.visible_names()
        if (self.folder / SINK_LOG).exists():
            # A file sink wrote here first, so its log determines which top-level files to read.
            return [
                SINK_LOG,
                *[name for name in names if name.startswith(BATCH_PREFIX)],
            ]
        return names

    def _absorbed_by(self, generations: Sequence[str]) -> BatchNames:
        if not generations:
            return BatchNames()
        return BatchNames.from_json(
            (Location(self.spark, generations[-1]) / _COVERED_MANIFEST).read_text()
        )

    def _confirm_generation(self, snapshot: LogSnapshot) -> None:
        for path in snapshot.generations[-1:]:
            generation = Location(self.spark, path)
            count_marker = generation / _FILE_COUNT
            if count_marker.exists() and generation.count_files() < int(
                count_marker.read_text()
            ):
                raise MissingRowsError(f"files are missing from {path}")

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def _paths_in(self, subfolder: str) -> list[str]:
        return [
            self._path(f"{subfolder}/{name}")
            for name in (self.folder / subfolder).names()
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        return (reader if self.schema is None else reader.schema(self.schema)).parquet(
            *paths
        )
