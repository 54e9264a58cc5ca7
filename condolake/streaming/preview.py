"""Console preview of the flat feed.

Spark's console sink collects each entire batch to the driver before printing its first rows.
This preview fetches only the rows that it prints.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from condolake.model import FLAT_FEED, TABLES, Feed, Table
from condolake.operators.flat import MESSAGE_METADATA_FIELDS, decode_flat_tables
from condolake.runtime import materialize
from condolake.sources.append_log import AppendLog
from condolake.streaming.runner import StatefulJob

_console_lock = threading.Lock()


def show_batch(rows: DataFrame, title: str, limit: int) -> None:
    """Print a title and a batch's first rows without interleaving with other streams' output."""
    with _console_lock:
        print(title)
        rows.show(limit)


class BatchPreview(StatefulJob):
    """Prints the first decoded rows of each table and records statistics for the full batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[Table] = TABLES,
        feed: Feed = FLAT_FEED,
        rows: int = 20,
    ):
        super().__init__(spark, folder, feed.topics(tables))
        self.tables = tables
        self.feed = feed
        self.rows = rows
        self.tallies = AppendLog(
            spark,
            f"{folder}/tallies",
            "table_name string, records bigint, corrupt bigint, newest_message timestamp",
        )

    def apply(self, messages: DataFrame, batch: str) -> None:
        decoded = materialize(decode_flat_tables(messages, self.tables, self.feed))
        metadata_cols = [
            *[field.name for field in MESSAGE_METADATA_FIELDS],
            "corrupt_body",
        ]
        for name in (table.name for table in self.tables):
            df = decoded.filter(col("table_name") == name).select(
                f"{name}.*", *metadata_cols
            )
            show_batch(df, f"{name}, batch {batch}", self.rows)
        batch_stats = decoded.groupBy("table_name").agg(
            count("*").alias("records"),
            count("corrupt_body").alias("corrupt"),
            F.max("msg_ts").alias("newest_message"),
        )
        self.tallies.append(batch_stats, batch)

    def read(self) -> DataFrame:
        """Return batch, record and corrupt-record counts and the latest message time per table."""
        return (
            self.tallies.read()
            .groupBy("table_name")
            .agg(
                count("*").alias("batches"),
                F.sum("records").alias("records"),
                F.sum("corrupt").alias("corrupt"),
                F.max("newest_message").alias("newest_message"),
            )
        )
