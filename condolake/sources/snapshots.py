"""The snapshot layer: full typed copies of each table under ``snapshot_date=<run date>``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from condolake.sources.filesystem import Location
from condolake.sources.folders import replace_table

_DATE_PREFIX = "snapshot_date="


class SnapshotStore:
    """Reads and writes date-partitioned snapshots under ``root``, one directory per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def folder(self, table: str, day: date) -> Location:
        return self.root / f"{table}/{_DATE_PREFIX}{day.isoformat()}"

    def write(self, df: DataFrame, table: str, day: date) -> None:
        """Overwrite only the partition for ``day``, even if ``df`` is empty."""
        replace_table(df, self.folder(table, day).path)

    def is_complete(self, table: str, day: date) -> bool:
        return (self.folder(table, day) / "_SUCCESS").exists()

    def dates(self, table: str) -> list[date]:
        """Return the dates of the table's complete snapshots in ascending order."""
        names = [
            name
            for name in (self.root / table).names()
            if name.startswith(_DATE_PREFIX)
        ]
        days = [date.fromisoformat(name.removeprefix(_DATE_PREFIX)) for name in names]
        return [day for day in days if self.is_complete(table, day)]

    def newest_date(self, *tables: str) -> date:
        """Return the latest date on which any of the tables has a complete snapshot."""
        days = [day for table in tables for day in self.dates(table)]
        if not days:
            raise FileNotFoundError(
                f"no snapshot of {', '.join(tables)} in {self.root.path}"
            )
        return max(days)

    def read(
        self, table: str, day: date, schema: StructType | None = None
    ) -> DataFrame:
        """Read the snapshot for ``day``, inferring the schema if none is given."""
        path = self.folder(table, day).path
        if not self.is_complete(table, day):
            raise FileNotFoundError(f"no finished snapshot in {path}")
        return (
            self.spark.read if schema is None else self.spark.read.schema(schema)
        ).parquet(path)

    def read_all(self, table: str) -> DataFrame:
        """Read all complete snapshots of the table, with the ``snapshot_date`` partition column."""
        paths = [self.folder(table, day).path for day in self.dates(table)]
        if not paths:
            raise FileNotFoundError(f"no snapshot of {table} in {self.root.path}")
        reader = self.spark.read.options(
            basePath=(self.root / table).path, mergeSchema=True
        )
        df = reader.parquet(*paths)
        return df.withColumn("snapshot_date", col("snapshot_date").cast("date"))
