"""Full and incremental transforms from the raw layer to typed tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from condolake.operators.flat import (
    POSITION_COLUMNS,
    normalize_raw_schema,
    cast_ids_to_long,
)
from condolake.operators.frames import union_all
from condolake.operators.incremental import filter_new_rows
from condolake.operators.normalize import normalize
from condolake.operators.versions import one_row_per_message
from condolake.runtime import run_concurrently
from condolake.sources.append_log import BATCH_PREFIX, AppendLog
from condolake.sources.batch_names import BatchNames, format_batch_name
from condolake.sources.filesystem import Location
from condolake.sources.snapshots import SnapshotStore

logger = logging.getLogger(__name__)

# Each incremental step writes a batch with a checkpoint of the raw entries processed so far.
_STEP, _DONE = "transform", "_done.json"


def today() -> date:
    return datetime.now(UTC).date()


def transform(
    spark: SparkSession,
    tables: str | Iterable[str],
    raw_root: str,
    snapshot_root: str,
    run_date: date | None = None,
) -> list[str]:
    """Write a full typed snapshot of each raw table for the run date (default: today in UTC).

    Any folder under ``raw_root`` can be a table. Its schema is read from its files, and
    conversions are chosen by column name. A rerun overwrites only the snapshot for its date.

    Returns:
        The names of the tables written. Tables without raw data are skipped with a warning.
    """
    table_names = [tables] if isinstance(tables, str) else list(dict.fromkeys(tables))
    snapshot_date = run_date or today()
    store = SnapshotStore(spark, snapshot_root)

    def write_snapshot(name: str) -> bool:
        raw_log = AppendLog(spark, f"{raw_root}/{name}")
        contents = raw_log.contents()
        if not contents:
            logger.warning("skipping %s: no raw data in %s", name, raw_root)
            return False
        store.write(
            normalize(cast_ids_to_long(raw_log.read(contents))), name, snapshot_date
        )
        return True

    results = run_concurrently(spark, write_snapshot, table_names)
    return [name for name, written in zip(table_names, results, strict=True) if written]


def transform_new_files(
    spark: SparkSession,
    raw_folder: str,
    typed_folder: str,
    tags: Mapping[str, int | str] | None = None,
    drop_repeats: bool = False,
    batches_per_step: int = 1000,
) -> None:
    """Transform the raw batches added since the last run and append them to the typed table.

    Progress is tracked by batch name and committed with the data, so neither a crash nor an
    erasure causes rows to be treated as new. If unprocessed batches have been compacted, the
    messages missing from the typed table are read from the compacted files.

    Args:
        tags: Constant columns to add to every row, such as the run number.
        drop_repeats: Deduplicate messages that were ingested more than once, as compaction
            does. Otherwise every raw row produces an output row.
        batches_per_step: Maximum number of raw batches per commit.

    Raises:
        MissingRowsError: If raw rows that were never transformed are no longer stored.
    """
    raw_log = AppendLog(spark, raw_folder)
    typed_log = AppendLog(spark, typed_folder)
    contents = raw_log.contents()
    next_step, processed = _read_progress(typed_log)
    step_counter = count(next_step)
    raw_log.confirm_complete(contents, needless=processed)
    tag_columns = {name: lit(value) for name, value in (tags or {}).items()}
    # Without a checkpoint, any incoming row may already be in the typed table.
    check_existing = drop_repeats or (
        processed == BatchNames() and bool(typed_log.contents())
    )

    def commit(df: DataFrame, processed: BatchNames, only_missing: bool) -> None:
        df = normalize(one_row_per_message(df) if drop_repeats else df)
        if only_missing and typed_log.contents():
            df = _find_missing_rows(typed_log.read(), df)

        def write_batch(path: str) -> None:
            df.withColumns(tag_columns).write.parquet(path)
            (Location(spark, path) / _DONE).write_text(processed.to_json())

        typed_log.append_files(
            write_batch, format_batch_name(_STEP, next(step_counter))
        )

    if not contents.absorbed <= processed:
        processed |= contents.absorbed
        commit(
            raw_log.read_entries([], contents.generations[-1:]),
            processed,
            only_missing=True,
        )
    pending = [name for name in contents.live if name not in processed]
    for start in range(0, len(pending), batches_per_step):
        batch_names = pending[start : start + batches_per_step]
        processed = processed.adding(batch_names)
        commit(
            normalize_raw_schema(raw_log.read_entries(batch_names)),
            processed,
            only_missing=check_existing,
        )


def _read_progress(typed_log: AppendLog) -> tuple[int, BatchNames]:
    """Return the next step number and the raw entries checkpointed as processed."""
    contents = typed_log.contents()
    next_step = contents.absorbed.adding(contents.live).next_number(
        f"{BATCH_PREFIX}{_STEP}"
    )
    checkpoint = (
        typed_log.folder
        / f"{BATCH_PREFIX}{format_batch_name(_STEP, next_step - 1)}/{_DONE}"
    )
    return next_step, (
        BatchNames.from_json(checkpoint.read_text())
        if checkpoint.exists()
        else BatchNames()
    )


def _find_missing_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming rows whose partition and offset are not in ``existing_df``.

    Rows without an offset are compared on all columns, using a multiset difference.
    """
    existing_df = union_all([existing_df, incoming_df.limit(0)]).select(
        *incoming_df.columns
    )
    has_offset = isnotnull("msg_offset")
    new_df = filter_new_rows(
        incoming_df.filter(has_offset), existing_df, POSITION_COLUMNS, span="msg_offset"
    )
    return new_df.union(
        incoming_df.filter(~has_offset).exceptAll(existing_df.filter(~has_offset))
    )
