"""Lake maintenance: incremental transforms, compaction, retention and erasure.

The steps are idempotent and can run in any order. After each transform, the typed tables
contain every message from the raw tables exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from condolake.jobs.compaction import DEFAULT_FILE_BYTES, compact_raw_table
from condolake.jobs.erasure import erase_rows
from condolake.jobs.transform import transform_new_files
from condolake.model import ENVELOPE_FEED, FLAT_FEED, RESIDENTS, TABLES, Feed, Table
from condolake.operators.changes import deleted_ids
from condolake.runtime import run_concurrently
from condolake.sources.append_log import AppendLog
from condolake.sources.lake import Lake
from condolake.sources.messages import MessageSource
from condolake.streaming.ingest import ingest_flat

Result = TypeVar("Result")


@dataclass(frozen=True)
class LakeMaintenance:
    """Maintenance steps that run concurrently across ``tables``.

    Raw folders written by an earlier ingest need no migration. For Spark file sink output,
    only files listed in the sink's log are read; for plain Parquet folders, all files are read.
    """

    spark: SparkSession
    lake: Lake
    tables: Sequence[Table] = TABLES
    feed: Feed = FLAT_FEED

    def ingest(self, source: MessageSource) -> None:
        """Append new flat records to the raw tables and quarantine corrupt message bodies."""
        folders = self.lake.raw, self.lake.checkpoints("raw")
        quarantine_root = self.lake.quarantine
        ingest_flat(
            self.spark,
            source,
            *folders,
            self.tables,
            self.feed,
            quarantine_root=quarantine_root,
        )

    def transform(self, tags: Mapping[str, int | str] | None = None) -> None:
        """Append missing messages to the typed tables, adding ``tags`` as constant columns."""

        def transform_table(table: Table, raw_log: AppendLog) -> None:
            typed_folder = self.lake.typed_table(table, self.feed)
            transform_new_files(
                self.spark, raw_log.folder.path, typed_folder, tags, drop_repeats=True
            )

        self._for_each_raw_table(transform_table)

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> list[str]:
        """Compact the raw tables and delete the superseded files written by this run.

        Returns:
            The superseded paths written by other runs, which are left to a retention job.
        """

        def compact_table(table: Table, raw_log: AppendLog) -> list[str]:
            compact_raw_table(self.spark, raw_log.folder.path, file_bytes)
            return raw_log.discard_superseded()

        return list(chain.from_iterable(self._for_each_raw_table(compact_table)))

    def erase_deleted(
        self,
        envelopes_df: DataFrame,
        table: Table = RESIDENTS,
        feed: Feed = ENVELOPE_FEED,
    ) -> None:
        """Erase the table's rows whose latest change in ``envelopes_df`` is a delete."""
        erase_rows(self.lake, table, deleted_ids(envelopes_df, table, feed), self.feed)

    def _for_each_raw_table(
        self, step: Callable[[Table, AppendLog], Result]
    ) -> list[Result]:
        logs = {
            t: AppendLog(self.spark, self.lake.raw_table(t, self.feed))
            for t in self.tables
        }
        non_empty_tables = [table for table, log in logs.items() if log.contents()]
        return run_concurrently(
            self.spark, lambda table: step(table, logs[table]), non_empty_tables
        )
