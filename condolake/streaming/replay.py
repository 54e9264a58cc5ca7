"""Ordered archive replay for jobs whose results depend on arrival order.

Messages may be spread across an archive's files in any order, so file-based batches cannot
guarantee ordering. Instead, all available files are sorted once and passed to the job in
consecutive slices sized roughly to the source's batch limit. Only one slice is reprocessed
after a failure.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, input_file_name, octet_length

from condolake.runtime import scratch_scope
from condolake.sources.append_log import BATCH_PREFIX, AppendLog
from condolake.sources.batch_names import format_batch_name
from condolake.sources.filesystem import Location
from condolake.sources.messages import MESSAGE_SCHEMA, ArchiveSource

BatchHandler = Callable[[DataFrame, str], None]

_SLICES = "_slices"


@dataclass(frozen=True)
class OrderedReplay:
    """Replays ``archive`` to ``handle`` in slices ordered by ``order`` and staged in ``folder``."""

    archive: ArchiveSource
    order: Sequence[str]
    handle: BatchHandler
    folder: str

    @property
    def source(self) -> ArchiveSource:
        """The source to use with :meth:`apply`, in which each batch contains all new files."""
        return replace(self.archive, max_files_per_batch=None, max_bytes_per_batch=None)

    def apply(self, messages: DataFrame, batch: str) -> None:
        staging_log = AppendLog(messages.sparkSession, self.folder)
        staging_dir, done_marker = (
            staging_log.folder / f"{prefix}{batch}"
            for prefix in (BATCH_PREFIX, "_finished/")
        )
        if done_marker.exists():
            return
        if self.archive == self.source and not staging_dir.exists():
            self.handle(messages, batch)
            return
        staging_log.append_files(lambda path: self._write_sorted(messages, path), batch)
        self._hand_over(staging_dir, batch)
        done_marker.write_text("")
        staging_dir.discard_if_own()

    def _write_sorted(self, messages: DataFrame, path: str) -> None:
        spark = messages.sparkSession
        sizes = messages.select(
            input_file_name().alias("file"), octet_length("msg_value")
        )
        num_files, num_bytes = sizes.agg(
            count_distinct("file"), F.sum(sizes[1])
        ).first()
        limits = (num_files, self.archive.max_files_per_batch), (
            num_bytes,
            self.archive.max_bytes_per_batch,
        )
        num_slices = max(
            math.ceil((total or 1) / limit) for total, limit in limits if limit
        )
        num_partitions = num_slices * spark.sparkContext.defaultParallelism
        partitioned_df = messages.repartitionByRange(num_partitions, *self.order)
        partitioned_df.write.option("maxRecordsPerFile", 0).parquet(path)
        (Location(spark, path) / _SLICES).write_text(str(num_slices))

    def _hand_over(self, staging_dir: Location, batch: str) -> None:
        part_files = [name for name in staging_dir.names() if name.startswith("part-")]
        part_files.sort(key=lambda name: int(name.split("-")[1]))
        files_per_slice = math.ceil(
            len(part_files) / int((staging_dir / _SLICES).read_text())
        )
        for slice_index, start in enumerate(range(0, len(part_files), files_per_slice)):
            slice_marker = staging_dir / f"_handled-{slice_index}"
            if not slice_marker.exists():
                paths = [
                    f"{staging_dir.path}/{name}"
                    for name in part_files[start : start + files_per_slice]
                ]
                with scratch_scope(staging_dir.spark):
                    slice_df = staging_dir.spark.read.schema(MESSAGE_SCHEMA).parquet(
                        *paths
                    )
                    self.handle(slice_df, format_batch_name(batch, slice_index))
                slice_marker.write_text("")
