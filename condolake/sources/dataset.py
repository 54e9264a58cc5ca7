"""Input data for the built-in queries: a directory with one ``<name>.parquet`` per input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from condolake.model import TABLES, Feed, Table
from condolake.operators.flat import raw_schema
from condolake.sources.messages import MESSAGE_SCHEMA, ArchiveSource

# Default limit on the bytes read from an archive per micro-batch.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class Dataset:
    """Reader for database exports (``imoveis``), raw tables (``raw_imoveis``) and archived
    messages (``flat_messages``, ``envelope_messages``, ``standby_messages``). Each input is read
    with its declared schema."""

    spark: SparkSession
    folder: str

    def export(self, table: Table) -> DataFrame:
        return self._read(table.name, table.typed_schema)

    def exports(self) -> dict[Table, DataFrame]:
        return {table: self.export(table) for table in TABLES}

    def raw(self, table: Table) -> DataFrame:
        return self._read(f"raw_{table.name}", raw_schema(table))

    def raw_tables(self) -> dict[Table, DataFrame]:
        return {table: self.raw(table) for table in TABLES}

    def messages(self, feed: Feed) -> DataFrame:
        return self._read(f"{feed.name}_messages", MESSAGE_SCHEMA)

    def archive(
        self, feed: Feed, max_bytes_per_batch: int | None = BATCH_BYTES
    ) -> ArchiveSource:
        """Return a streaming source for the feed's archived messages."""
        path = self._path(f"{feed.name}_messages")
        return ArchiveSource(path, max_bytes_per_batch=max_bytes_per_batch)

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
