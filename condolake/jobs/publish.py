"""Jobs that derive full tables from the change log, the raw layer or an export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from condolake.functions.utc import date_literal, midnight_timestamp
from condolake.model import ENVELOPE_FEED, FLAT_FEED, TABLES, Feed, Table, all_columns
from condolake.operators.changes import (
    change_messages,
    parse_envelopes,
    get_latest_changes,
    get_active_rows,
    filter_by_table,
)
from condolake.operators.constraints import validate_rows
from condolake.operators.derived_logs import rebuild_change_messages
from condolake.operators.history import table_as_of
from condolake.operators.normalize import normalize, to_wire
from condolake.operators.versions import latest_rows
from condolake.runtime import run_concurrently, materialize, scratch_scope
from condolake.sources.append_log import AppendLog
from condolake.sources.folders import replace_table
from condolake.sources.snapshots import SnapshotStore


def publish_current_state(
    messages: DataFrame,
    root: str,
    tables: Sequence[Table] = TABLES,
    feed: Feed = ENVELOPE_FEED,
) -> dict[Table, DataFrame]:
    """Replay envelopes into one typed folder per table and return a DataFrame reading each."""
    spark = messages.sparkSession
    with scratch_scope(spark):
        latest_changes = materialize(
            get_latest_changes(
                change_messages(messages, tables, feed, images=["after"])
            )
        )

        def publish(table: Table) -> DataFrame:
            return replace_table(
                get_active_rows(latest_changes, table, "lsn"), f"{root}/{table.name}"
            )

        return dict(zip(tables, run_concurrently(spark, publish, tables), strict=True))


def publish_by_table(
    combined_df: DataFrame, root: str, tables: Sequence[Table] = TABLES
) -> dict[Table, DataFrame]:
    """Split a multi-table DataFrame into one folder per table, dropping other tables' columns."""
    spark = combined_df.sparkSession
    with scratch_scope(spark):
        materialized_df = materialize(combined_df)

        def publish(table: Table) -> DataFrame:
            other_columns = set(all_columns(tables)) - set(table.columns)
            rows = filter_by_table(materialized_df, table).drop(
                "table_name", *other_columns
            )
            return replace_table(rows, f"{root}/{table.name}")

        return dict(zip(tables, run_concurrently(spark, publish, tables), strict=True))


def publish_clean_archive(
    messages: DataFrame,
    folder: str,
    quarantine_folder: str,
    num_partitions: int,
    feed: Feed = ENVELOPE_FEED,
) -> DataFrame:
    """Write the valid change events in ``messages`` to a clean archive and quarantine the rest.

    Returns:
        A DataFrame that reads the archived messages, with added ``row_id`` and ``lsn`` columns.
    """
    with scratch_scope(messages.sparkSession):
        parsed_df = materialize(parse_envelopes(messages, feed=feed))
        invalid_df = parsed_df.filter("fault IS NOT NULL")
        replace_table(
            invalid_df.selectExpr(*messages.columns, "fault AS reason"),
            quarantine_folder,
        )
        clean_df = rebuild_change_messages(
            parsed_df.filter("fault IS NULL").drop("fault"), num_partitions
        )
        return replace_table(
            clean_df.select(*messages.columns, "row_id", "lsn"), folder
        )


def backfill_snapshots(
    change_log: DataFrame,
    table: Table,
    days: Sequence[date],
    store: SnapshotStore,
    name: str,
) -> None:
    """Write the table's state as of the start of each day to that day's snapshot of ``name``."""
    with scratch_scope(store.spark):
        snapshots = materialize(table_as_of(change_log, table, days))

        def publish(day: date) -> None:
            rows = snapshots.filter(col("snapshot_date") == date_literal(day))
            store.write(rows.drop("snapshot_date"), name, day)

        run_concurrently(store.spark, publish, set(days))


def backfill_raw(
    exports: Mapping[Table, DataFrame],
    raw_root: str,
    export_date: date,
    feed: Feed = FLAT_FEED,
) -> None:
    """Append an export to the raw layer, encoded like the connector's initial snapshot.

    Rows are timestamped at the start of ``export_date``, so later messages supersede them, and
    use their row id as the offset. Each date gets its own negative partition, so positions never
    collide with real messages or other exports. Backfilling the same date again is a no-op.
    """
    spark = next(iter(exports.values())).sparkSession

    def append_export(table: Table) -> None:
        rows = to_wire(exports[table], table).select(
            *table.columns,
            lit(-export_date.toordinal()).alias("msg_partition"),
            col(table.key).alias("msg_offset"),
            midnight_timestamp(export_date).alias("msg_ts"),
        )
        AppendLog(spark, f"{raw_root}/{feed.folder(table)}").append(
            rows, f"export-{export_date}"
        )

    run_concurrently(spark, append_export, exports)


def publish_valid(
    raw_tables: Mapping[Table, DataFrame], valid_root: str, quarantine_root: str
) -> dict[Table, DataFrame]:
    """Publish the latest rows that satisfy every constraint and quarantine the others.

    Valid rows reference only valid rows. ``raw_tables`` must list parents before children.

    Returns:
        Per table, the union of valid and quarantined rows, each with its ``verdict``.
    """
    spark = next(iter(raw_tables.values())).sparkSession
    validated_tables: dict[Table, DataFrame] = {}
    verdicts: dict[str, DataFrame] = {}

    def publish(table: Table) -> DataFrame:
        is_valid = col("verdict") == "valid"
        rows = validated_tables[table]
        valid_df = replace_table(
            rows.filter(is_valid).drop("verdict"), f"{valid_root}/{table.name}"
        )
        rejected_df = replace_table(
            rows.filter(~is_valid), f"{quarantine_root}/{table.name}"
        )
        return valid_df.withColumn("verdict", lit("valid")).unionByName(rejected_df)

    with scratch_scope(spark):
        for table, raw_df in raw_tables.items():
            latest_df = normalize(latest_rows(raw_df, table))
            validated_tables[table] = materialize(
                validate_rows(latest_df, table, verdicts, sample_from=raw_df)
            )
            verdicts[table.name] = validated_tables[table].selectExpr(
                f"{table.key} AS row_id", "verdict"
            )
        return dict(
            zip(
                validated_tables,
                run_concurrently(spark, publish, validated_tables),
                strict=True,
            )
        )
