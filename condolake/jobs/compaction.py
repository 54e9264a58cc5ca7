"""Compaction of the small files that streaming ingestion writes to a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, struct, substring_index

from condolake.functions.compare import columns_equal
from condolake.functions.utc import day_key, utc_date
from condolake.operators.flat import POSITION_COLUMNS, normalize_raw_schema
from condolake.operators.frames import constant_rows
from condolake.operators.skew import input_size_bytes
from condolake.operators.versions import one_row_per_message
from condolake.runtime import materialize, scratch_scope
from condolake.sources.append_log import AppendLog
from condolake.sources.filesystem import Location

DEFAULT_FILE_BYTES = 128 << 20


class LostMessagesError(RuntimeError):
    """Messages are missing from the compacted files. The original files remain in use."""


def compact_raw_table(
    spark: SparkSession, folder: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact a raw table into files of about ``file_bytes``, partitioned by ``ingest_month``.

    Messages ingested more than once are deduplicated. The new files are committed atomically
    after verifying that they contain every message. Ingestion can run concurrently.

    Returns:
        A DataFrame that reads the compacted files.
    """
    log = AppendLog(spark, folder)
    contents = log.contents()
    original_df = normalize_raw_schema(log.read(contents))
    month = substring_index(day_key(utc_date("msg_ts")), "-", 2)
    messages = one_row_per_message(original_df).withColumn("ingest_month", month)

    def write_compacted(path: str) -> None:
        # Small files are a poor estimate of the compacted size, so measure a materialized copy.
        repartitioned_df = _repartition_by_file_size(materialize(messages), file_bytes)
        repartitioned_df.write.partitionBy("ingest_month").parquet(path)
        if not (Location(spark, path) / "ingest_month=*").count_matches():
            # Write an empty file to preserve the schema of an empty table.
            original_df.limit(0).write.parquet(f"{path}/ingest_month=none")
        verify_no_message_loss(
            original_df, spark.read.schema(messages.schema).parquet(path)
        )

    with scratch_scope(spark):
        return spark.read.schema(messages.schema).parquet(
            log.rewrite(contents, write_compacted)
        )


def verify_no_message_loss(old: DataFrame, new: DataFrame) -> None:
    """Raise :class:`LostMessagesError` if any (partition, offset) in ``old`` is not in ``new``."""
    positions = old.select(*POSITION_COLUMNS).distinct().alias("old")
    same_position = columns_equal("old", "new", POSITION_COLUMNS)
    missing_df = positions.join(new.alias("new"), same_position, "left_anti")
    count, first = missing_df.agg(
        F.count("*"), F.min(struct(*POSITION_COLUMNS))
    ).first()
    if count:
        raise LostMessagesError(
            f"{count} missing from the new files, first partition {first[0]}, offset {first[1]}"
        )


def _repartition_by_file_size(stored: DataFrame, file_bytes: int) -> DataFrame:
    """Hash-partition each month's rows into partitions of about ``file_bytes``."""
    month_counts = stored.groupBy("ingest_month").count().collect()
    bytes_per_row = input_size_bytes(stored) / max(
        1, sum(num_rows for _, num_rows in month_counts)
    )
    allocations, num_partitions = [], 0
    for month, num_rows in month_counts:
        num_files = max(1, int(num_rows * bytes_per_row / file_bytes + 0.5))
        allocations.append(
            {"_month": month, "_first_task": num_partitions, "_files": num_files}
        )
        num_partitions += num_files
    layout_df = constant_rows(
        stored.sparkSession, allocations, "_month string, _first_task int, _files int"
    )
    partition_id = col("_first_task") + pmod(F.hash(*stored.columns), col("_files"))
    return (
        stored.join(broadcast(layout_df), expr("ingest_month <=> _month"))
        .repartitionById(max(1, num_partitions), partition_id)
        .select(*stored.columns)
        .sortWithinPartitions("ingest_month", "msg_offset")
    )
