"""Deduplicated storage for the CDC events that a stream has consumed for one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from condolake.model import Table
from condolake.operators.changes import first_sent, decode_after_image
from condolake.operators.flat import MESSAGE_METADATA_FIELDS
from condolake.sources.keyed_table import LatestTable


class ChangeStore(LatestTable):
    """Stores one typed row per change, from the message with the lowest partition and offset.

    That message may arrive in a later batch than one of its duplicates, so all changes are
    stored and jobs filter them only after deduplication.

    Args:
        by_row: Whether the job looks up changes by row ID rather than by ``lsn``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, by_row: bool = False
    ):
        self.table = table
        payload = (
            table.typed_schema.add("lsn", "long")
            .add("op", "string")
            .add("commit_ms", "long")
        )
        self.content = payload.names
        schema = StructType([*payload.fields, *MESSAGE_METADATA_FIELDS])
        keys = [table.key, "lsn"] if by_row else ["lsn", table.key]
        super().__init__(spark, folder, schema, keys, order=first_sent())

    def rows_of(self, events: DataFrame) -> DataFrame:
        """Decode this table's change events into the store's schema. Requires after images."""
        return decode_after_image(
            events, self.table, *self.schema.names[len(self.table.fields) :]
        )
