"""Data quality checks for the raw layer and the change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from condolake.functions.utc import midnight_timestamp
from condolake.jobs.publish import publish_valid
from condolake.model import ENVELOPE_FEED, PROPERTIES, TABLES, TRANSACTIONS
from condolake.operators import raw_audits, reconcile
from condolake.operators.changes import (
    build_change_log,
    committed_before,
    get_latest_changes_from_log,
)
from condolake.operators.constraints import count_violations
from condolake.operators.frames import union_with_label, union_tables, with_row_ids
from condolake.operators.history import find_sequence_violations
from condolake.plans import EXPORT_DATE
from condolake.runtime import materialize
from condolake.sources.dataset import Dataset
from condolake.sources.lake import Lake


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, length, primary key and foreign key violations in the raw layer.

    Returns one row per constraint, including those with no violations. Each row beyond the
    first for an id counts as a primary key violation.
    """
    return count_violations(Dataset(spark, data_dir).raw_tables())


def publish_valid_rows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the rows that satisfy all constraints; quarantine the rest and their dependents.

    Returns each id's validation result: ``valid``, ``null_value``, ``too_long``,
    ``missing_parent`` or ``rejected_parent``. Only the latest row per id is validated.
    """
    lake = Lake.at(spark, lake_root)
    raw_tables = Dataset(spark, data_dir).raw_tables()
    validated_tables = publish_valid(
        raw_tables, lake.folder("valid"), f"{lake.quarantine}/rows"
    )
    validation_results = union_tables(
        with_row_ids(validated_tables), before=["row_id", "verdict"]
    )
    return validation_results.select("table_name", "row_id", "verdict")


def audit_undecodable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw dates and amounts that the transform would silently convert to null.

    Returns one row per message and column, with the raw string and whether it is malformed or
    out of range.
    """
    dataset = Dataset(spark, data_dir)
    undecodable_by_table = {
        table.name: raw_audits.find_undecodable_values(dataset.raw(table), table)
        for table in filter(raw_audits.has_encoded_columns, TABLES)
    }
    return union_with_label(undecodable_by_table, "table_name")


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, distinct values, lengths and most frequent value.

    Statistics are exact and computed on the values as stored, for the lake's data dictionary.
    """
    return raw_audits.profile_columns(Dataset(spark, data_dir).raw_tables())


def audit_mart_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much appended updates and duplicates inflate condominium transaction counts.

    ``excess`` is the published count minus the count using only the latest row per id.
    """
    dataset = Dataset(spark, data_dir)
    return raw_audits.mart_overcount(dataset.raw(TRANSACTIONS), dataset.raw(PROPERTIES))


def audit_change_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes inconsistent with the row's previous change, a sign of lost or corrupt events.

    ``problem`` is ``no_start``, ``after_delete``, ``double_insert``, or ``broken_chain`` if a
    change's before image does not match the previous change's after image.
    """
    messages = Dataset(spark, data_dir).messages(ENVELOPE_FEED)
    return find_sequence_violations(
        build_change_log(messages, images=["before", "after"])
    )


def reconcile_row_growth(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Check that each table's row count change since the export equals inserts minus deletes.

    Returns one row per table. Lost messages can cause a mismatch, but redeliveries cannot.
    """
    dataset = Dataset(spark, data_dir)
    change_log = build_change_log(
        dataset.messages(ENVELOPE_FEED), images=[], where=~committed_before(export_date)
    )
    return reconcile.check_row_growth(dataset.exports(), change_log)


def reconcile_log_with_export(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Find rows that differ between the export and the change log replayed to ``export_date``.

    The log's initial snapshot excludes old transactions, so their absence is not a mismatch.
    """
    dataset = Dataset(spark, data_dir)
    change_log = build_change_log(
        dataset.messages(ENVELOPE_FEED), where=committed_before(export_date)
    )
    latest_changes = materialize(get_latest_changes_from_log(change_log))
    mismatches = {
        table.name: reconcile.compare_log_with_export(
            latest_changes, export_df, table, table != TRANSACTIONS
        )
        for table, export_df in dataset.exports().items()
    }
    return union_with_label(mismatches, "table_name")


def find_deleted_rows_in_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the raw layer that have been deleted from the source database.

    The flat feed has no delete events, so deletes can only be detected by comparing with the
    export. Returns one row per id.
    """
    dataset = Dataset(spark, data_dir)
    deleted_by_table = {
        t.name: reconcile.missing_from_export(dataset.raw(t), dataset.export(t), t)
        for t in TABLES
    }
    return union_with_label(deleted_by_table, "table_name")


def diff_snapshots(
    spark: SparkSession, data_dir: str, since: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the rows added or changed in the raw layer from the start of ``since`` onward.

    Compares the latest rows after decoding, so redeliveries and reverted changes are ignored.
    """
    in_old_snapshot = col("msg_ts") < midnight_timestamp(since)
    differences = {
        table.name: reconcile.changed_since(raw_df, table, in_old_snapshot)
        for table, raw_df in Dataset(spark, data_dir).raw_tables().items()
    }
    return union_with_label(differences, "table_name")
