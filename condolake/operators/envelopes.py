"""Operators for CDC envelopes, which hold a row's before and after images and source metadata.

These operators accept both batch and streaming input. They parse each body once, handle all
tables in one scan, and read only the fields that the caller needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from condolake.functions.bodies import parse_json_lenient, parse_json_strict
from condolake.functions.once import evaluate_once
from condolake.functions.topics import table_name
from condolake.functions.wire import decode_text, parse_integer
from condolake.model import (
    ENVELOPE_FEED,
    TABLES,
    Feed,
    Field,
    FieldKind,
    Table,
    all_columns,
    all_fields,
    text_schema,
)
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.routing import filter_topics, drop_tombstones

# The fields of an envelope's "source" and "transaction" objects, as named by the connector.
SOURCE_FIELDS = (
    "version",
    "connector",
    "name",
    "ts_ms",
    "snapshot",
    "db",
    "schema",
    "table",
    "txId",
    "lsn",
    "xmin",
)
TRANSACTION_FIELDS = ("id", "total_order", "data_collection_order")


def envelope_schema(**struct_fields: Sequence[str]) -> StructType:
    """Build a schema of ``op``, ``ts_ms`` and each struct's requested fields, all as strings."""
    schema = text_schema(["op", "ts_ms"])
    for name, field_names in struct_fields.items():
        schema.add(name, text_schema(field_names))
    return schema


def parse_envelopes(
    messages_df: DataFrame, **struct_fields: Sequence[str]
) -> DataFrame:
    """Drop tombstones and add an ``envelope`` column, which is null if the body is unparseable.

    ``struct_fields`` lists the fields to read, as in ``source=["lsn"]``. Only a body that fails
    strict parsing is parsed again, to distinguish a malformed field from unparseable text.
    """
    schema = envelope_schema(**struct_fields)
    body = col("msg_value")
    envelope = coalesce(
        parse_json_strict(body, schema), parse_json_lenient(body, schema)
    )
    return drop_tombstones(messages_df).withColumn("envelope", evaluate_once(envelope))


def parse_table_envelopes(
    messages_df: DataFrame,
    tables: Sequence[Table],
    feed: Feed,
    **struct_fields: Sequence[str],
) -> DataFrame:
    """Apply :func:`parse_envelopes` to the tables' topics and add a ``table_name`` column."""
    parsed_df = parse_envelopes(
        filter_topics(messages_df, feed.topics(tables)), **struct_fields
    )
    return parsed_df.withColumn("table_name", table_name("topic"))


def mask_other_table_columns(image: str, tables: Sequence[Table]) -> Column:
    """Return a row image with the columns that belong only to other tables set to null."""
    field_exprs = []
    for name in all_columns(tables):
        value = f"{image}.`{name}`"
        tables_with_column = [
            f"'{table.name}'" for table in tables if name in table.columns
        ]
        if len(tables_with_column) < len(tables):
            value = (
                f"IF(table_name IN ({', '.join(tables_with_column)}), {value}, NULL)"
            )
        field_exprs.append(f"{value} AS `{name}`")
    return expr(f"struct({', '.join(field_exprs)})")


def wire_columns(image: str, fields: Sequence[Field]) -> list[Column]:
    """Return an image's fields with raw layer types: ids as integers, the rest as strings."""
    columns_by_field = {field: col(f"{image}.{field.name}") for field in fields}
    return [
        (parse_integer(column) if field.kind is FieldKind.ID else column).alias(
            field.name
        )
        for field, column in columns_by_field.items()
    ]


def typed_columns(image: str, fields: Sequence[Field]) -> list[Column]:
    """Decode an image's fields to their database types. Undecodable values become null."""
    return [
        decode_text(col(f"{image}.{field.name}"), field.kind).alias(field.name)
        for field in fields
    ]


def decode_envelopes(
    messages_df: DataFrame, tables: Sequence[Table] = TABLES, feed: Feed = ENVELOPE_FEED
) -> DataFrame:
    """Flatten every envelope field into a string column, such as ``after_nome``."""
    columns = all_columns(tables)
    struct_fields = {
        "before": columns,
        "after": columns,
        "source": SOURCE_FIELDS,
        "transaction": TRANSACTION_FIELDS,
    }
    parsed_df = parse_table_envelopes(
        messages_df, tables, feed, **struct_fields
    ).selectExpr(
        "table_name",
        *POSITION_COLUMNS,
        "envelope IS NOT NULL AS readable",
        "envelope.*",
    )
    masked_df = parsed_df.withColumns(
        {
            image: mask_other_table_columns(image, tables)
            for image in ("before", "after")
        }
    )
    field_exprs = [
        f"`{name}`.`{field_name}` AS `{name}_{field_name.lower()}`"
        for name, field_names in struct_fields.items()
        for field_name in field_names
    ]
    return masked_df.selectExpr(
        "table_name", *POSITION_COLUMNS, "readable", "op", "ts_ms", *field_exprs
    )


def after_images(
    messages_df: DataFrame, table: Table, feed: Feed = ENVELOPE_FEED
) -> DataFrame:
    """Extract each envelope's ``after`` image as a struct of strings, or null for a delete.

    If the body cannot be parsed, the ``unreadable`` column holds the whole message instead.
    """
    return parse_table_envelopes(
        messages_df, [table], feed, after=table.columns
    ).select(
        "envelope.after",
        when(isnull("envelope"), struct(*messages_df.columns)).alias("unreadable"),
    )


def unwrap(
    messages_df: DataFrame, tables: Sequence[Table] = TABLES, feed: Feed = ENVELOPE_FEED
) -> DataFrame:
    """Convert snapshot reads, inserts and updates to flat records. Deletes are dropped."""
    parsed_df = parse_table_envelopes(
        messages_df, tables, feed, after=all_columns(tables)
    )
    return (
        parsed_df.filter("envelope.op IN ('r', 'c', 'u')")
        .withColumn("after", mask_other_table_columns("envelope.after", tables))
        .select(
            "table_name", *POSITION_COLUMNS, *wire_columns("after", all_fields(tables))
        )
    )


def include_tables(
    messages_df: DataFrame, include_list: str | Sequence[str]
) -> DataFrame:
    """Keep messages whose source ``schema.table`` is in ``include_list``, regardless of topic.

    The list may be a comma-separated string, as in a connector's configuration. Adds the matched
    entry as ``source_table``, and the envelope's ``op``.
    """
    entries = include_list.split(",") if isinstance(include_list, str) else include_list
    return (
        parse_envelopes(messages_df, source=["schema", "table"])
        .selectExpr(
            *messages_df.columns,
            "concat(envelope.source.schema, '.', envelope.source.table) AS source_table",
            "envelope.op",
        )
        .filter(col("source_table").isin([entry.strip() for entry in entries]))
    )


def summarize_source_transactions(messages_df: DataFrame) -> DataFrame:
    """Return one row per database transaction, with event counts and a flag for missing events.

    Events are pre-aggregated by position in the transaction and by topic, so a bulk transaction
    is never collected in a single task and duplicate deliveries count once.
    """
    parsed_df = parse_envelopes(
        messages_df, source=["txId", "ts_ms"], transaction=["total_order"]
    )
    events_df = parsed_df.select(
        "topic",
        "envelope.op",
        parse_integer(col("envelope.source.txId")).alias("tx_id"),
        parse_integer(col("envelope.transaction.total_order")).alias("place"),
        parse_integer(col("envelope.source.ts_ms")).alias("commit_ms"),
    ).filter("op IN ('c', 'u', 'd') AND tx_id IS NOT NULL AND place IS NOT NULL")

    op_codes = {"inserts": "c", "updates": "u", "deletes": "d"}
    preaggregated_df = events_df.groupingSets(
        [("tx_id", "place"), ("tx_id", "topic")], "tx_id", "place", "topic"
    ).agg(
        F.max("commit_ms").alias("commit_ms"),
        *[bool_or(col("op") == op).alias(name) for name, op in op_codes.items()],
    )
    return preaggregated_df.groupBy("tx_id").agg(
        count("place").alias("event_count"),
        *[expr(f"count(place) FILTER (WHERE {name})").alias(name) for name in op_codes],
        count("topic").alias("topics"),
        F.max("place").alias("last_order"),
        F.max("commit_ms").alias("commit_ms"),
        expr("min(place) != 1 OR max(place) != count(place)").alias("has_gap"),
    )
