"""Derive a unified change log, a transaction ledger and a cleaned archive from the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from condolake.jobs.publish import publish_by_table, publish_clean_archive
from condolake.model import ENVELOPE_FEED, FLAT_FEED, STANDBY_FEED, TABLES, TRANSACTIONS
from condolake.operators.changes import build_change_log, committed_before
from condolake.operators.derived_logs import transaction_ledger, unified_log
from condolake.operators.flat import POSITION_COLUMNS, flat_records
from condolake.operators.frames import union_tables
from condolake.plans import EXPORT_DATE
from condolake.runtime import scratch_scope
from condolake.sources.dataset import Dataset
from condolake.sources.folders import replace_table
from condolake.sources.lake import Lake


def unify_feeds_into_one_log(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutover_date: date = date(2024, 9, 1),
) -> DataFrame:
    """Publish one continuous log per table across the cutover from flat records to envelopes.

    Returns one row per event that changes a row, inferring the operation for flat records. Rows
    missing from the envelope feed's initial snapshot are treated as deleted. Transactions are
    exempt because that snapshot includes only recent ones.
    """
    dataset = Dataset(spark, data_dir)
    output_root = f"{Lake.at(spark, lake_root).snapshots}/unified_log"
    records = {
        table: flat_records(dataset.messages(FLAT_FEED), table) for table in TABLES
    }
    changes = build_change_log(dataset.messages(ENVELOPE_FEED))
    full_snapshot_tables = [table for table in TABLES if table != TRANSACTIONS]
    with scratch_scope(spark):
        log = unified_log(
            dataset.raw_tables(), records, changes, cutover_date, full_snapshot_tables
        )
        published = publish_by_table(log, output_root)
    return union_tables(published, before=["row_id", "seq", "op", "origin", "event_ts"])


def post_transaction_ledger(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Publish the transactions as a ledger of opening entries, reversals and postings.

    Ledger sums by resident, property or day match those of the current transactions, so reports
    do not need to resolve updates and deletes. Each run overwrites the ledger.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    is_post_export = ~committed_before(export_date)
    change_log = build_change_log(
        dataset.messages(ENVELOPE_FEED), [TRANSACTIONS], where=is_post_export
    )
    with scratch_scope(spark):
        ledger = transaction_ledger(
            dataset.export(TRANSACTIONS), change_log, export_date
        )
        return replace_table(ledger, f"{lake.refined}/transaction_ledger")


def republish_change_log(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    partitions: int = 12,
) -> DataFrame:
    """Rewrite the standby broker's corrupted log to restore ordering and compaction guarantees.

    Changes are deduplicated, keyed by row and partitioned by key, and a tombstone follows each
    delete. Payloads that are not valid change messages are quarantined.
    """
    lake = Lake.at(spark, lake_root)
    messages = Dataset(spark, data_dir).messages(STANDBY_FEED)
    output_paths = (
        lake.folder("archive/republished"),
        f"{lake.quarantine}/not_republished",
    )
    return publish_clean_archive(
        messages, *output_paths, partitions, STANDBY_FEED
    ).selectExpr(
        "topic",
        "row_id",
        "lsn",
        "msg_value IS NULL AS is_tombstone",
        *POSITION_COLUMNS,
        "msg_key",
        "msg_value",
    )
