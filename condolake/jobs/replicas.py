"""Typed replicas of the source tables, with one row per id, updated by incremental merges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from condolake.functions.utc import month_number, utc_date
from condolake.model import Table
from condolake.operators.changes import change_sort_keys, decode_after_image
from condolake.operators.flat import MESSAGE_METADATA_FIELDS, POSITION_COLUMNS
from condolake.operators.normalize import normalize
from condolake.operators.versions import ARRIVAL_ORDER, drop_null_ids
from condolake.runtime import run_concurrently, materialize, scratch_scope
from condolake.sources.keyed_table import LatestTable


class TableReplica:
    """A replica of a source table, maintained from its CDC log.

    Each row stores the ``lsn`` of its latest change, and deleted rows are kept as tombstones.
    A stale change therefore cannot overwrite or restore a row, which makes merges idempotent
    and independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.table = table
        schema = table.typed_schema.add("lsn", "long").add("deleted", "boolean")
        schema.add("msg_partition", "integer").add("msg_offset", "long")
        self.stored = LatestTable(
            spark, folder, schema, [table.key], change_sort_keys()
        )

    def load(self, export_df: DataFrame) -> None:
        """Bootstrap from an export. Its rows have a null ``lsn``, so any change supersedes them."""
        null_columns = {name: lit(None) for name in ("lsn", *POSITION_COLUMNS)}
        self.stored.load(export_df.withColumns({**null_columns, "deleted": lit(False)}))

    def merge(self, changes_df: DataFrame, batch_name: str | None = None) -> None:
        """Apply this table's change events, which must include their after images."""
        is_deleted = expr("op = 'd'").alias("deleted")
        self.stored.merge(
            decode_after_image(
                changes_df, self.table, "lsn", is_deleted, *POSITION_COLUMNS
            ),
            batch_name,
        )

    def read(self) -> DataFrame:
        """Return the non-deleted rows, each with the ``lsn`` of its latest change."""
        return (
            self.stored.read().filter("NOT deleted").select(*self.table.columns, "lsn")
        )


def merge_monthly_batches(
    replicas: Mapping[Table, TableReplica], messages_df: DataFrame
) -> None:
    """Backfill replicas from archived change events, one batch per UTC month of ``msg_ts``."""
    spark = messages_df.sparkSession
    with scratch_scope(spark):
        changes_df = materialize(
            messages_df.withColumn("month", month_number(utc_date("msg_ts")))
            .select(
                "table_name", "month", "row_id", "lsn", "op", "after", *POSITION_COLUMNS
            )
            .sortWithinPartitions("table_name", "month")
        )
        months = sorted(
            row.month for row in changes_df.select("month").distinct().collect()
        )

        def backfill_replica(replica: TableReplica) -> None:
            for month in months:
                replica.merge(changes_df.filter(col("month") == month))
            replica.stored.fold()

        run_concurrently(spark, backfill_replica, replicas.values())


class FlatReplica:
    """A replica of a source table, upserted from its flat feed (last write wins, by arrival).

    The flat feed has no delete events, so rows are never removed.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.table = table
        schema = StructType([*table.typed_schema.fields, *MESSAGE_METADATA_FIELDS]).add(
            "loaded", "boolean"
        )
        self.stored = LatestTable(
            spark, folder, schema, [table.key], [*ARRIVAL_ORDER, "loaded"]
        )

    def load(self, raw_df: DataFrame) -> None:
        """Bootstrap from the latest rows of a raw table. They win ties against later upserts."""
        self.stored.load(
            normalize(self.stored.combine(self._versions(raw_df, loaded=True)))
        )

    def upsert(self, records_df: DataFrame, batch_name: str | None = None) -> None:
        self.stored.merge(
            normalize(self._versions(records_df, loaded=False)), batch_name
        )

    def read(self) -> DataFrame:
        return self.stored.read().drop("loaded")

    def _versions(self, raw_df: DataFrame, loaded: bool) -> DataFrame:
        return drop_null_ids(raw_df, self.table).select(
            *self.table.columns, *ARRIVAL_ORDER, lit(loaded).alias("loaded")
        )
