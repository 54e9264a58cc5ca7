"""Streaming ingestion of broker messages into the data lake.

Each table has its own stream, with a single topic and a separate checkpoint. Each ingestion
function runs all of its streams and fails as soon as any of them fails.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from condolake.model import ENVELOPE_FEED, FLAT_FEED, TABLES, Feed, Table, text_schema
from condolake.operators.changes import change_messages
from condolake.operators.envelopes import after_images, wire_columns
from condolake.operators.flat import (
    POSITION_COLUMNS,
    decode_flat,
    raw_schema,
    drop_corrupt_rows,
)
from condolake.operators.incremental import filter_new_rows
from condolake.runtime import materialize
from condolake.sources.append_log import AppendLog
from condolake.sources.filesystem import Location
from condolake.sources.folders import SINK_LOG, append_parquet, read_csv, write_csv
from condolake.sources.messages import MessageSource
from condolake.streaming.preview import show_batch
from condolake.streaming.runner import Stream, foreach_batch_sink, run_streams

UNREADABLE_FOLDER = "unreadable_envelopes"


def ingest_flat(
    spark: SparkSession,
    source: MessageSource,
    raw_root: str,
    checkpoint_root: str,
    tables: Sequence[Table] = TABLES,
    feed: Feed = FLAT_FEED,
    *,
    quarantine_root: str | None = None,
    tags: Mapping[str, int | str] | None = None,
    preview_rows: int = 0,
) -> None:
    """Append each table's flat records to its directory in the raw layer.

    Args:
        quarantine_root: Output path for corrupt records. If unset, each is written to the raw
            table as an all-null row with the message body in ``corrupt_body``.
        tags: Constant columns to add to every row, such as a run number.
        preview_rows: Number of rows to print from each decoded batch.
    """

    def write_batch(table: Table, messages: DataFrame, batch_id: str) -> None:
        df = decode_flat(messages, table, feed)
        df = df.withColumns({name: lit(value) for name, value in (tags or {}).items()})
        if preview_rows or quarantine_root:
            df = materialize(df)
        if preview_rows:
            show_batch(df, f"{feed.topic(table)}, batch {batch_id}", preview_rows)
        if quarantine_root:
            df, corrupt = _split_valid_and_corrupt(df)
            AppendLog(spark, f"{quarantine_root}/{feed.folder(table)}").append(
                corrupt, batch_id
            )
        AppendLog(spark, f"{raw_root}/{feed.folder(table)}").append(df, batch_id)

    run_streams(
        spark, source, _flat_streams(write_batch, checkpoint_root, tables, feed)
    )


def recover_flat_ingest(
    spark: SparkSession,
    source: MessageSource,
    raw_root: str,
    checkpoint_root: str,
    quarantine_root: str,
    tables: Sequence[Table] = TABLES,
    feed: Feed = FLAT_FEED,
) -> None:
    """Replay the topics after checkpoint loss, appending only records missing from the raw layer.

    Messages are matched to stored rows by exact partition and offset, so gaps below the highest
    stored offset are backfilled too. :func:`ingest_flat` can resume from the new checkpoints.
    """

    def write_batch(table: Table, messages: DataFrame, batch_id: str) -> None:
        valid, corrupt = _split_valid_and_corrupt(
            materialize(decode_flat(messages, table, feed))
        )
        for root, df in ((quarantine_root, corrupt), (raw_root, valid)):
            log = AppendLog(spark, f"{root}/{feed.folder(table)}", df.schema)
            log.append(
                filter_new_rows(df, log.read(), POSITION_COLUMNS, span="msg_offset"),
                batch_id,
            )

    run_streams(
        spark, source, _flat_streams(write_batch, checkpoint_root, tables, feed)
    )


def ingest_after_images(
    spark: SparkSession,
    source: MessageSource,
    csv_root: str,
    checkpoint_root: str,
    quarantine_root: str,
    tables: Sequence[Table] = TABLES,
    feed: Feed = ENVELOPE_FEED,
) -> None:
    """Append after images to each table's CSV directory and quarantine unreadable messages.

    Each message is fetched and parsed once for both outputs.
    """
    quarantine = AppendLog(spark, f"{quarantine_root}/{UNREADABLE_FOLDER}")

    def write_batch(table: Table, messages: DataFrame, batch_id: str) -> None:
        parsed = materialize(after_images(messages, table, feed))
        df = parsed.filter("unreadable IS NULL").select("after.*")
        unreadable = parsed.filter("unreadable.topic IS NOT NULL").select(
            "unreadable.*"
        )
        quarantine.append(unreadable.withColumn("reason", lit("unreadable")), batch_id)
        AppendLog(spark, f"{csv_root}/{table.name}").append_files(
            partial(write_csv, df), batch_id
        )

    for table in tables:
        Location(spark, f"{csv_root}/{table.name}").make_folder()
    streams = [
        Stream(
            [feed.topic(table)],
            foreach_batch_sink(partial(write_batch, table)),
            f"{checkpoint_root}/{table.name}",
            tied_output=f"{csv_root}/{table.name}",
        )
        for table in tables
    ]
    run_streams(spark, source, streams)


def read_after_images(spark: SparkSession, csv_root: str, table: Table) -> DataFrame:
    """Read the output of :func:`ingest_after_images` for a table."""
    return read_csv(spark, f"{csv_root}/{table.name}", text_schema(table.columns))


def ingest_by_operation(
    spark: SparkSession,
    source: MessageSource,
    log_root: str,
    checkpoint_root: str,
    tables: Sequence[Table] = TABLES,
    feed: Feed = ENVELOPE_FEED,
) -> None:
    """Append change events to ``<table>/op=<operation>``, using the before image for deletes."""

    def build_writer(
        table: Table, messages: DataFrame, folder: str
    ) -> DataStreamWriter:
        df = (
            change_messages(messages, [table], feed, images=("before", "after"))
            .withColumn("image", expr("IF(op = 'd', before, after)"))
            .select(*wire_columns("image", table.fields), "*")
            .select(*_operation_schema(table).names)
        )
        return append_parquet(df, folder, "op")

    streams = [
        _file_stream(
            [feed.topic(table)],
            partial(build_writer, table),
            f"{log_root}/{table.name}",
            f"{checkpoint_root}/{table.name}",
        )
        for table in tables
    ]
    run_streams(spark, source, streams)


def read_by_operation(spark: SparkSession, log_root: str, table: Table) -> DataFrame:
    """Read the output of :func:`ingest_by_operation` for a table."""
    return spark.read.schema(_operation_schema(table)).parquet(
        f"{log_root}/{table.name}"
    )


def archive_topics(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str],
    folder: str,
    checkpoint: str,
) -> None:
    """Copy messages byte for byte into a directory that an ``ArchiveSource`` can replay."""
    run_streams(
        spark, source, [_file_stream(topics, append_parquet, folder, checkpoint)]
    )


def _flat_streams(
    write_batch: Callable[[Table, DataFrame, str], None],
    checkpoint_root: str,
    tables: Sequence[Table],
    feed: Feed,
) -> list[Stream]:
    return [
        Stream(
            [feed.topic(table)],
            foreach_batch_sink(partial(write_batch, table)),
            f"{checkpoint_root}/{feed.folder(table)}",
        )
        for table in tables
    ]


def _file_stream(
    topics: Sequence[str],
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    folder: str,
    checkpoint: str,
) -> Stream:
    sink_log = f"{folder}/{SINK_LOG}"
    return Stream(
        topics, lambda messages: build_writer(messages, folder), checkpoint, sink_log
    )


def _split_valid_and_corrupt(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    corrupt = df.filter("corrupt_body IS NOT NULL").select(
        *POSITION_COLUMNS, "msg_ts", "corrupt_body"
    )
    return drop_corrupt_rows(df), corrupt


def _operation_schema(table: Table) -> StructType:
    return (
        raw_schema(table)
        .add("lsn", "long")
        .add("commit_ms", "long")
        .add("op", "string")
    )
