"""Jobs that build the refined-layer marts from typed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from condolake.model import FLAT_FEED, PROPERTIES, TRANSACTIONS, Feed
from condolake.operators.frames import union_with_label
from condolake.operators.marts import MART_SCHEMAS, build_marts
from condolake.runtime import run_concurrently
from condolake.sources.folders import replace_table
from condolake.sources.snapshots import SnapshotStore


def refine(
    spark: SparkSession,
    snapshot_root: str,
    refined_root: str,
    snapshot_date: date | None = None,
    feed: Feed = FLAT_FEED,
) -> date:
    """Rebuild the marts from one snapshot (the latest by default) and return its date.

    Each snapshot is a full copy, so reading more than one would double-count rows. If either
    input has no snapshot for that date, the job fails before modifying any mart.
    """
    store = SnapshotStore(spark, snapshot_root)
    day = snapshot_date or store.newest_date(
        feed.folder(TRANSACTIONS), feed.folder(PROPERTIES)
    )
    transactions = store.read(feed.folder(TRANSACTIONS), day, TRANSACTIONS.typed_schema)
    properties = store.read(feed.folder(PROPERTIES), day, PROPERTIES.typed_schema)
    publish_marts(transactions, properties, refined_root)
    return day


def publish_marts(
    transactions: DataFrame, properties: DataFrame, refined_root: str
) -> None:
    """Build each mart and overwrite its folder under ``refined_root``."""
    marts = build_marts(transactions, properties)
    run_concurrently(
        transactions.sparkSession,
        lambda name: replace_table(marts[name], f"{refined_root}/{name}"),
        marts,
    )


def read_mart(spark: SparkSession, refined_root: str, name: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMAS[name]).parquet(f"{refined_root}/{name}")


def read_stacked_marts(spark: SparkSession, refined_root: str) -> DataFrame:
    """Union all published marts, labeled by a ``mart`` column, with keys before measures."""
    combined_df = union_with_label(
        {name: read_mart(spark, refined_root, name) for name in MART_SCHEMAS}, "mart"
    )
    keys = ["mart", "condominio_id", "morador_id", "data_transacao", "tipo"]
    return combined_df.select(
        *keys, *[name for name in combined_df.columns if name not in keys]
    )
