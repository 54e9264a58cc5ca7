"""Streaming jobs that process all available messages in a dataset's archive, then stop.

Each job resumes from its checkpoints when rerun with the same ``lake_root``. A micro-batch reads
about ``max_bytes_per_batch`` of the archive, which bounds the work reprocessed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from condolake.model import ENVELOPE_FEED, FLAT_FEED, TABLES
from condolake.operators.flat import POSITION_COLUMNS, ingested_schema
from condolake.operators.frames import union_tables
from condolake.sources.append_log import AppendLog
from condolake.sources.dataset import BATCH_BYTES, Dataset
from condolake.sources.lake import Lake
from condolake.streaming import ingest
from condolake.streaming.matching import UpdatesAfterTransactions
from condolake.streaming.monitors import EditSessions, HourlyRates, LateChangeRouter
from condolake.streaming.preview import BatchPreview


def ingest_flat_to_raw(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
    preview_rows: int = 0,
) -> DataFrame:
    """Stream the four tables' flat records into the append-only raw layer.

    Returns one row per message with a body, still wire-encoded. Updates and redeliveries are
    appended as new rows. A corrupt body produces an all-null row with ``is_corrupt`` set.
    """
    lake = Lake.at(spark, lake_root)
    source = Dataset(spark, data_dir).archive(FLAT_FEED, max_bytes_per_batch)
    ingest.ingest_flat(
        spark, source, lake.raw, lake.checkpoints("raw"), preview_rows=preview_rows
    )
    raw_dfs = {
        t: AppendLog(spark, lake.raw_table(t), ingested_schema(t)).read()
        for t in TABLES
    }
    return (
        union_tables(raw_dfs, before=POSITION_COLUMNS, after=["corrupt_body"])
        .withColumn("is_corrupt", isnotnull("corrupt_body"))
        .drop("corrupt_body")
    )


def ingest_envelopes_to_csv(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream CDC envelopes and append each table's after-images to its own CSV directory.

    Returns one row of strings per parseable envelope; deletes produce all-null rows. Malformed
    bodies are quarantined.
    """
    lake = Lake.at(spark, lake_root)
    source = Dataset(spark, data_dir).archive(ENVELOPE_FEED, max_bytes_per_batch)
    ingest.ingest_after_images(
        spark, source, lake.csv, lake.checkpoints("csv"), lake.quarantine
    )
    return union_tables(
        {t: ingest.read_after_images(spark, lake.csv, t) for t in TABLES}
    )


def split_changes_by_operation(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Write the change log partitioned by operation: snapshot read, insert, update or delete.

    Returns one row per change message, including redeliveries. Deletes contain the available
    fields of the before-image.
    """
    lake = Lake.at(spark, lake_root)
    source = Dataset(spark, data_dir).archive(ENVELOPE_FEED, max_bytes_per_batch)
    root = f"{lake.raw}/by_operation"
    ingest.ingest_by_operation(spark, source, root, lake.checkpoints("by_operation"))
    change_dfs = {
        table: ingest.read_by_operation(spark, root, table) for table in TABLES
    }
    return union_tables(
        change_dfs, before=["op", *POSITION_COLUMNS, "lsn", "commit_ms"]
    )


def preview_decoded_batches(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
    rows: int = 5,
) -> DataFrame:
    """Print the first rows of each decoded flat-feed batch and count the processed records.

    No records are ingested, so an operator can inspect a feed before or during ingestion.
    """
    job = BatchPreview(spark, Lake.at(spark, lake_root).folder("preview"), rows=rows)
    job.run(Dataset(spark, data_dir).archive(FLAT_FEED, max_bytes_per_batch))
    return job.read()


def stream_hourly_change_rates(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Count snapshot reads, inserts, updates and deletes per table and hour.

    Messages are bucketed by UTC commit hour, however late they arrive. Redeliveries are counted.
    """
    job = HourlyRates(spark, Lake.at(spark, lake_root).folder("hourly_rates"))
    job.run(Dataset(spark, data_dir).archive(ENVELOPE_FEED, max_bytes_per_batch))
    return job.read()


def stream_late_changes(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Route changes more than an hour behind their partition's high-water mark to a side output.

    Returns the late changes, which may belong to periods that were already reported.
    """
    job = LateChangeRouter(spark, Lake.at(spark, lake_root).folder("late_changes"))
    job.run(Dataset(spark, data_dir).archive(ENVELOPE_FEED, max_bytes_per_batch))
    return job.read().select(
        "table_name", *POSITION_COLUMNS, "row_id", "lsn", "behind_ms"
    )


def stream_updates_after_transactions(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Join new transactions to updates of the same property within the following week.

    Returns one row per pair, with the delay between their commits. Either side may arrive first.
    """
    job = UpdatesAfterTransactions(
        spark, Lake.at(spark, lake_root).folder("updates_after")
    )
    job.run(Dataset(spark, data_dir).archive(ENVELOPE_FEED, max_bytes_per_batch))
    return job.read()


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    max_bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Sessionize each row's changes to identify rows that are updated continuously.

    Returns one row per session. A gap of more than 30 minutes between commits starts a new one.
    """
    job = EditSessions(spark, Lake.at(spark, lake_root).folder("edit_sessions"))
    job.run(Dataset(spark, data_dir).archive(ENVELOPE_FEED, max_bytes_per_batch))
    return job.read()
