"""Build data marts from the raw log, a snapshot or the current state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from condolake.functions.utc import midnight_timestamp
from condolake.jobs.refine import publish_marts, read_stacked_marts, refine
from condolake.jobs.refresh import RefreshableDailyMart
from condolake.model import ENVELOPE_FEED, FLAT_FEED, PROPERTIES, TRANSACTIONS, Table
from condolake.operators import marts
from condolake.operators.changes import (
    apply_changes,
    build_change_log,
    committed_before,
    get_latest_changes_from_log,
)
from condolake.operators.normalize import normalize
from condolake.operators.reports import build_wide_facts
from condolake.operators.versions import latest_rows
from condolake.plans import EXPORT_DATE
from condolake.runtime import run_concurrently, materialize, scratch_scope
from condolake.sources.dataset import Dataset
from condolake.sources.folders import replace_table
from condolake.sources.lake import Lake
from condolake.sources.snapshots import SnapshotStore


def count_transactions_per_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw transactions per property, as input to the condominium mart.

    Counts every raw row with a transaction id, including superseded versions and duplicates.
    """
    return marts.count_per_property(Dataset(spark, data_dir).raw(TRANSACTIONS))


def mart_transactions_per_condominium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw transactions per condominium by joining them to properties.

    The join fans out: each raw transaction row is counted once per matching raw property row.
    Unmatched transactions are excluded.
    """
    dataset = Dataset(spark, data_dir)
    return marts.count_per_condominium(
        dataset.raw(TRANSACTIONS), dataset.raw(PROPERTIES)
    )


def mart_total_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum raw transaction amounts per resident.

    Includes every raw row. Refunds reduce the total, which is null if no amount can be decoded.
    """
    return marts.total_per_resident(
        normalize(Dataset(spark, data_dir).raw(TRANSACTIONS))
    )


def mart_daily_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount and count of raw transactions per day and property type.

    Each raw transaction row is counted once per matching raw property row. Types are compared
    exactly, and undecodable dates are grouped under a null day.
    """
    dataset = Dataset(spark, data_dir)
    return marts.daily_by_type(
        normalize(dataset.raw(TRANSACTIONS)), dataset.raw(PROPERTIES)
    )


def refine_snapshot_to_marts(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Write the database export as the ``export_date`` snapshot and publish the marts from it.

    Returns the union of the three marts, labeled by the ``mart`` column.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    store = SnapshotStore(spark, lake.snapshots)
    run_concurrently(
        spark,
        lambda table: store.write(
            dataset.export(table), FLAT_FEED.folder(table), export_date
        ),
        [TRANSACTIONS, PROPERTIES],
    )
    refine(spark, lake.snapshots, lake.refined, export_date)
    return read_stacked_marts(spark, lake.refined)


def marts_from_current_state(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Publish the marts from the export plus later changes, counting each current row once.

    Unlike marts built from the raw log, these reflect updates and deletes. Returns their union.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    source_tables = [TRANSACTIONS, PROPERTIES]
    change_log = build_change_log(
        dataset.messages(ENVELOPE_FEED),
        source_tables,
        where=~committed_before(export_date),
    )
    with scratch_scope(spark):
        latest_changes = materialize(get_latest_changes_from_log(change_log))

        def build_current_state(table: Table) -> DataFrame:
            return materialize(
                apply_changes(dataset.export(table), latest_changes, table)
            )

        transactions, properties = run_concurrently(
            spark, build_current_state, source_tables
        )
        publish_marts(transactions, properties, lake.refined)
    return read_stacked_marts(spark, lake.refined)


def refresh_daily_mart(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    initial_load_date: date = date(2024, 5, 1),
) -> DataFrame:
    """Build the daily mart as of ``initial_load_date``, then refresh it incrementally.

    Only days affected by later messages are replaced, and ``refreshed`` flags them. The result
    matches a full rebuild.
    """
    dataset = Dataset(spark, data_dir)
    transactions = normalize(dataset.raw(TRANSACTIONS))
    properties = dataset.export(PROPERTIES)
    is_new = col("msg_ts") >= midnight_timestamp(initial_load_date)
    mart = RefreshableDailyMart(
        spark, Lake.at(spark, lake_root).folder("refreshed_daily_mart")
    )
    mart.add(transactions.filter(~is_new), properties, delivery=1)
    mart.add(transactions.filter(is_new), properties, delivery=2)
    return (
        mart.read()
        .withColumn("refreshed", expr("delivery = 2"))
        .drop("delivery", "month")
    )


def wide_transaction_facts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish each transaction's latest row joined to its property, condominium and resident.

    Returns one denormalized row per transaction id, for reporting without joins. Columns from
    an unmatched dimension are null.
    """
    raw_tables = Dataset(spark, data_dir).raw_tables()
    latest_by_table = {
        table: normalize(latest_rows(raw_df, table))
        for table, raw_df in raw_tables.items()
    }
    output_path = f"{Lake.at(spark, lake_root).refined}/transaction_facts"
    return replace_table(build_wide_facts(latest_by_table, raw_tables), output_path)
