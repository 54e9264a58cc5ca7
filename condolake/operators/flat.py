"""Operators for the flat feed, whose message bodies contain only the row's after image.

All operators support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from condolake.functions.bodies import parse_json_strict
from condolake.functions.compare import any_of
from condolake.functions.once import evaluate_columns_once, evaluate_once
from condolake.functions.topics import table_name
from condolake.model import FLAT_FEED, Feed, Table
from condolake.operators.routing import filter_topics, drop_tombstones

# Source message metadata, kept so that raw rows can be ordered, deduplicated and audited.
MESSAGE_METADATA_FIELDS = (
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_ts", TimestampType()),
)
POSITION_COLUMNS = ("msg_partition", "msg_offset")


def raw_schema(table: Table) -> StructType:
    """Return the table's wire schema with the message metadata fields appended."""
    return StructType([*table.wire_schema.fields, *MESSAGE_METADATA_FIELDS])


def ingested_schema(table: Table) -> StructType:
    """Return the output schema of :func:`decode_flat`."""
    return raw_schema(table).add("corrupt_body", BinaryType())


def cast_ids_to_long(df: DataFrame) -> DataFrame:
    """Cast ``int`` id columns to ``bigint``, since earlier ingests may have stored 32-bit ids."""
    int_id_cols = [
        name for name, dtype in df.dtypes if dtype == "int" and name.endswith("_id")
    ]
    return df.withColumns({name: col(name).cast("bigint") for name in int_id_cols})


def normalize_raw_schema(df: DataFrame) -> DataFrame:
    """Apply :func:`cast_ids_to_long` and add any missing message metadata columns as nulls."""
    missing = [
        field for field in MESSAGE_METADATA_FIELDS if field.name not in df.columns
    ]
    return cast_ids_to_long(df).withColumns(
        {f.name: lit(None).cast(f.dataType) for f in missing}
    )


def decode_flat(messages: DataFrame, table: Table, feed: Feed = FLAT_FEED) -> DataFrame:
    """Decode each non-tombstone message on the table's topic into a raw row.

    A body is *corrupt* if it cannot be parsed or one of its ids is neither null nor a 64-bit
    JSON integer. In that case all data columns are null and the body is kept in ``corrupt_body``.
    """
    record = parse_json_strict(col("msg_value"), table.wire_schema)
    return (
        drop_tombstones(filter_topics(messages, feed.topic(table)))
        .withColumn("record", evaluate_once(record))
        .selectExpr(
            "record.*",
            *[field.name for field in MESSAGE_METADATA_FIELDS],
            "IF(record IS NULL, msg_value, NULL) AS corrupt_body",
        )
    )


def decode_flat_tables(
    messages: DataFrame, tables: Sequence[Table], feed: Feed = FLAT_FEED
) -> DataFrame:
    """Decode messages like :func:`decode_flat`, but for multiple tables in a single scan.

    The result has one struct column per table. A row's data is in the struct matching its
    ``table_name``; the other structs are null.
    """
    record_cols = [
        when(
            col("topic") == feed.topic(table),
            parse_json_strict(col("msg_value"), table.wire_schema),
        ).alias(table.name)
        for table in tables
    ]
    table_names = [table.name for table in tables]
    return (
        drop_tombstones(filter_topics(messages, feed.topics(tables)))
        .select("*", evaluate_columns_once(*record_cols))
        .select(
            table_name("topic").alias("table_name"),
            *table_names,
            *[field.name for field in MESSAGE_METADATA_FIELDS],
            when(~any_of(map(isnotnull, table_names)), col("msg_value")).alias(
                "corrupt_body"
            ),
        )
    )


def drop_corrupt_rows(decoded: DataFrame) -> DataFrame:
    """Filter out rows with a corrupt body and drop the ``corrupt_body`` column."""
    return decoded.filter("corrupt_body IS NULL").drop("corrupt_body")


def flat_records(
    messages: DataFrame, table: Table, feed: Feed = FLAT_FEED
) -> DataFrame:
    """Decode the table's messages into raw rows, skipping tombstones and corrupt bodies."""
    return drop_corrupt_rows(decode_flat(messages, table, feed))
