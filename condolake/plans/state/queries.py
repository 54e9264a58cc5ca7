"""Current state, point-in-time snapshots and version history of the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from condolake.jobs.publish import (
    backfill_raw,
    backfill_snapshots,
    publish_current_state,
)
from condolake.jobs.replicas import FlatReplica, TableReplica, merge_monthly_batches
from condolake.model import (
    ENVELOPE_FEED,
    FLAT_FEED,
    PROPERTIES,
    RESIDENTS,
    TABLES,
    TRANSACTIONS,
)
from condolake.operators import changes, history
from condolake.operators.changes import (
    CHANGE_KEY,
    build_change_log,
    change_messages,
    committed_before,
)
from condolake.operators.flat import POSITION_COLUMNS, flat_records, raw_schema
from condolake.operators.frames import union_tables, with_row_ids
from condolake.plans import EXPORT_DATE
from condolake.runtime import run_concurrently
from condolake.sources.append_log import AppendLog
from condolake.sources.dataset import Dataset
from condolake.sources.folders import replace_table
from condolake.sources.lake import Lake
from condolake.sources.snapshots import SnapshotStore


def current_state_from_changes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Replay inserts, updates and deletes to build each table's current state with typed columns.

    Each row is the full after image of its latest change, or is dropped if that is a delete.
    """
    output_root = Lake.at(spark, lake_root).folder("current")
    current_state = publish_current_state(_read_envelopes(spark, data_dir), output_root)
    return union_tables(with_row_ids(current_state), before=["row_id", "lsn"])


def merge_changes_into_export(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Load the export into keyed tables and merge later changes in monthly batches.

    Returns the current rows. ``lsn`` is null for rows with no changes since the export.
    """
    dataset = Dataset(spark, data_dir)
    replica_root = Lake.at(spark, lake_root).folder("replicas")
    replicas = {
        table: TableReplica(spark, f"{replica_root}/{table.name}", table)
        for table in TABLES
    }
    run_concurrently(
        spark, lambda table: replicas[table].load(dataset.export(table)), TABLES
    )
    change_events = change_messages(dataset.messages(ENVELOPE_FEED), images=["after"])
    change_log = changes.deduplicate_changes(
        change_events.drop("topic", "msg_key", "msg_value")
    )
    merge_monthly_batches(replicas, change_log.filter(~committed_before(export_date)))
    merged = {table: replica.read() for table, replica in replicas.items()}
    return union_tables(with_row_ids(merged), before=["row_id", "lsn"])


def upsert_flat_records(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load the latest raw row per id with typed columns, then upsert new flat records.

    The most recently sent version replaces the entire row. Rows are never deleted.
    """
    dataset = Dataset(spark, data_dir)
    replica_root = Lake.at(spark, lake_root).folder("flat_replicas")
    replicas = {
        table: FlatReplica(spark, f"{replica_root}/{table.name}", table)
        for table in TABLES
    }

    def sync_replica(replica: FlatReplica) -> None:
        replica.load(dataset.raw(replica.table))
        replica.upsert(flat_records(dataset.messages(FLAT_FEED), replica.table))
        replica.stored.fold()

    run_concurrently(spark, sync_replica, replicas.values())
    upserted = {table: replica.read() for table, replica in replicas.items()}
    return union_tables(
        with_row_ids(upserted), before=["row_id"], after=POSITION_COLUMNS
    )


def backfill_raw_from_export(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Load the export into the raw layer in the wire format of the connector's initial snapshot.

    This bootstraps a lake without sending the whole database through the broker.
    """
    lake = Lake.at(spark, lake_root)
    backfill_raw(Dataset(spark, data_dir).exports(), lake.raw, export_date)
    raw_tables = {
        t: AppendLog(spark, lake.raw_table(t), raw_schema(t)).read() for t in TABLES
    }
    return union_tables(with_row_ids(raw_tables), before=["row_id"])


def property_version_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish each property's version history with validity intervals (SCD Type 2).

    A version is valid until the property's values change or the property is deleted.
    """
    change_log = build_change_log(_read_envelopes(spark, data_dir), [PROPERTIES])
    output_path = Lake.at(spark, lake_root).folder(f"history/{PROPERTIES.name}")
    return replace_table(history.version_history(change_log, PROPERTIES), output_path)


def residents_as_of_dates(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    snapshot_dates: Sequence[date] = (
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
    ),
) -> DataFrame:
    """Backfill missing snapshots of the resident table for the given dates.

    Each snapshot reflects the changes committed before 00:00 UTC on its date, including
    late-arriving ones. Returns all snapshots that have been backfilled into the lake.
    """
    change_log = build_change_log(_read_envelopes(spark, data_dir), [RESIDENTS])
    store = SnapshotStore(spark, Lake.at(spark, lake_root).snapshots)
    snapshot_name = ENVELOPE_FEED.folder(RESIDENTS)
    backfill_snapshots(change_log, RESIDENTS, snapshot_dates, store, snapshot_name)
    return store.read_all(snapshot_name).select("snapshot_date", *RESIDENTS.columns)


def column_change_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of updates.

    Returns one row per update and changed column, with the old and new values in wire format.
    """
    return history.column_change_history(
        build_change_log(_read_envelopes(spark, data_dir), images=["before", "after"])
    )


def net_changes_in_period(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 11, 1),
    end_date: date = date(2024, 12, 1),
) -> DataFrame:
    """Collapse the changes committed in ``[start_date, end_date)`` to one net change per row.

    Applying each ``net_op`` to a downstream replica is equivalent to applying every change.
    """
    in_period = ~committed_before(start_date) & committed_before(end_date)
    return changes.net_changes(
        build_change_log(_read_envelopes(spark, data_dir), where=in_period)
    )


def transactions_with_property_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new transactions with their property's point-in-time type, condominium and valuation.

    Properties are looked up as of the transaction's log position. Their columns are null if the
    property was unknown or deleted at that point.
    """
    change_log = build_change_log(
        _read_envelopes(spark, data_dir), [PROPERTIES, TRANSACTIONS]
    )
    return history.with_property_as_of(change_log)


def daily_property_stock(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 9, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute the end-of-day count and total valuation of existing properties per type.

    Days without changes are forward-filled. A type is omitted on days when it has no properties.
    """
    change_log = build_change_log(_read_envelopes(spark, data_dir), [PROPERTIES])
    return history.daily_stock(change_log, first_day, last_day)


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    horizon: date = date(2024, 12, 1),
) -> DataFrame:
    """Write a compacted message archive that replays to the same state as the full archive.

    Drops redeliveries, invalid messages and all but the latest of each row's changes before
    ``horizon``. Returns the retained changes.
    """
    messages = _read_envelopes(spark, data_dir)
    retained_changes = changes.drop_superseded(change_messages(messages), horizon)
    output_path = Lake.at(spark, lake_root).folder("archive/compacted")
    compacted_log = replace_table(
        retained_changes.select(*messages.columns, *CHANGE_KEY, "op"), output_path
    )
    return compacted_log.select(*CHANGE_KEY, "op", *POSITION_COLUMNS)


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).messages(ENVELOPE_FEED)
