"""Data quality checks for CDC messages produced by the connector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    isnull,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from condolake.functions.bodies import (
    is_readable,
    parse_json_lenient,
    parse_json_strict,
)
from condolake.functions.once import evaluate_once
from condolake.functions.topics import table_name
from condolake.functions.wire import parse_integer
from condolake.model import ENVELOPE_FEED, FLAT_FEED, TABLES, Feed, Table, text_schema
from condolake.operators.changes import (
    CHANGE_KEY,
    ROW_KEY,
    change_messages,
    parse_envelopes,
    change_sort_keys,
)
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.frames import constant_rows, union_all
from condolake.operators.ordered import previous_row, scan_in_order
from condolake.operators.routing import filter_topics, drop_tombstones
from condolake.runtime import materialize


def find_corrupt_flat_messages(
    messages: DataFrame, table: Table, feed: Feed = FLAT_FEED
) -> DataFrame:
    """Return the table's flat messages that have a corrupt body, adding a ``reason`` column."""
    body = col("msg_value")
    return (
        drop_tombstones(filter_topics(messages, feed.topic(table)))
        .filter(isnull(parse_json_strict(body, table.wire_schema)))
        .withColumn("reason", when(is_readable(body), "bad_id").otherwise("unreadable"))
    )


def find_invalid_envelopes(
    messages: DataFrame, tables: Sequence[Table] = TABLES, feed: Feed = ENVELOPE_FEED
) -> DataFrame:
    """Return non-tombstone messages that are not valid change events, adding a ``reason``."""
    parsed = parse_envelopes(messages, tables, feed)
    return parsed.filter("fault IS NOT NULL").selectExpr(
        *messages.columns, "fault AS reason"
    )


def detect_schema_drift(
    messages: DataFrame, tables: Sequence[Table] = TABLES, feed: Feed = FLAT_FEED
) -> DataFrame:
    """Count how often each declared or observed top-level field is present, null or absent."""
    body_map = parse_json_lenient(col("msg_value"), MapType(StringType(), StringType()))
    bodies = (
        drop_tombstones(filter_topics(messages, feed.topics(tables)))
        .select(
            table_name("topic").alias("table_name"), "msg_ts", evaluate_once(body_map)
        )
        .toDF("table_name", "msg_ts", "members")
        .filter("members IS NOT NULL")
    )
    # Search the keys in reverse to get the last occurrence of a duplicate key. A null sentinel
    # key is appended once per body, so its count equals the number of bodies.
    reverse_position = "array_position(reverse(map_keys(members)), name)"
    last_value = f"map_values(members)[size(members) - {reverse_position}]"
    observed_fields = bodies.selectExpr(
        "table_name",
        "msg_ts",
        f"""inline(transform(
                array_append(array_distinct(map_keys(members)), NULL),
                name -> struct(name AS field_name, {last_value} IS NULL AS is_null)))""",
        "false AS declared",
    )
    declared_fields = constant_rows(
        messages.sparkSession,
        (
            {"table_name": table.name, "field_name": name, "declared": True}
            for table in tables
            for name in table.columns
        ),
        "table_name string, field_name string, declared boolean",
    )
    field_stats = materialize(
        union_all([observed_fields, declared_fields])
        .groupBy("table_name", "field_name")
        .agg(
            bool_or("declared").alias("declared"),
            count("is_null").alias("present"),
            count_if("is_null").alias("null_values"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    totals = field_stats.filter("field_name IS NULL").selectExpr(
        "table_name", "present AS bodies"
    )
    return (
        field_stats.filter("field_name IS NOT NULL")
        .join(broadcast(totals), "table_name", "left")
        .selectExpr(
            "table_name",
            "field_name",
            "declared",
            "present",
            "null_values",
            "coalesce(bodies, 0) - present AS absent",
            "first_seen",
            "last_seen",
        )
    )


def find_message_key_violations(
    messages: DataFrame, tables: Sequence[Table] = TABLES, feed: Feed = ENVELOPE_FEED
) -> DataFrame:
    """Find rows whose changes span multiple partitions or have a missing or mismatched key.

    The broker only guarantees ordering within a partition and compacts by key, so consumers that
    rely on arrival order can end up with a stale version of these rows.
    """
    changes = change_messages(messages, tables, feed).withColumn(
        "key_id", _row_id_from_key(tables)
    )
    partition_counts = changes.groupBy(*ROW_KEY, "msg_partition").agg(
        count("*").alias("messages"),
        expr("count_if(msg_key IS NULL)").alias("without_key"),
        expr("count_if(msg_key IS NOT NULL AND NOT key_id <=> row_id)").alias(
            "under_other_key"
        ),
    )
    return (
        partition_counts.groupBy(*ROW_KEY)
        .agg(
            count("*").alias("partitions"),
            *[
                F.sum(name).alias(name)
                for name in ("messages", "without_key", "under_other_key")
            ],
        )
        .filter("partitions > 1 OR without_key > 0 OR under_other_key > 0")
    )


def find_missing_tombstones(
    messages: DataFrame, tables: Sequence[Table] = TABLES, feed: Feed = ENVELOPE_FEED
) -> DataFrame:
    """Find deleted rows that would still have a message on the broker after log compaction.

    Compaction retains the latest message per serialized key in each partition, so a row's
    tombstone does not remove messages whose key is wrong, missing or serialized differently.
    """
    message_cols = ["topic", "msg_key", "msg_partition", "msg_offset"]
    changes = materialize(
        change_messages(messages, tables, feed).select(*CHANGE_KEY, "op", *message_cols)
    )
    # Messages with a null key are never superseded, so group them by their own offset.
    compaction_key = [
        *message_cols[:-1],
        when(isnull("msg_key"), col("msg_offset")).alias("keyless"),
    ]
    retained_offsets = (
        filter_topics(messages, feed.topics(tables))
        .groupBy(*compaction_key)
        .agg(F.max("msg_offset").alias("msg_offset"))
        .selectExpr("topic", *POSITION_COLUMNS, "msg_partition AS lingers_in")
    )
    return (
        changes.join(retained_offsets, ["topic", *POSITION_COLUMNS], "left")
        .groupBy(*ROW_KEY)
        .agg(
            F.max(struct(*change_sort_keys(), "op")).alias("last"),
            count_distinct("lingers_in").alias("partitions"),
        )
        .filter("last.op = 'd' AND partitions > 0")
        .selectExpr(*ROW_KEY, "last.lsn AS delete_lsn", "partitions")
    )


def find_offset_gaps(offsets: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between observed offsets, per topic and partition.

    Offsets are packed into 64-bit masks before the shuffle, which deduplicates them and reduces
    shuffle size by up to 64x. Each mask is expanded into runs of consecutive offsets, and gaps
    are detected between adjacent runs.
    """
    partition_cols = ["topic", "msg_partition"]
    masks = offsets.groupBy(
        *partition_cols, expr("msg_offset & ~63L").alias("base")
    ).agg(expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("mask"))

    def build_set_bits_sql(mask: str) -> str:
        return f"filter(sequence(0, 63), bit -> bit_get({mask}, bit) = 1)"

    runs = (
        masks.withColumn(
            "first_bit", expr(build_set_bits_sql("mask & ~shiftleft(mask, 1)"))
        )
        .withColumn(
            "last_bit", expr(build_set_bits_sql("mask & ~shiftrightunsigned(mask, 1)"))
        )
        .selectExpr(*partition_cols, "base", "inline(arrays_zip(first_bit, last_bit))")
        .selectExpr(
            *partition_cols,
            "base + first_bit AS run_start",
            "base + last_bit AS run_end",
        )
    )
    return (
        scan_in_order(
            runs, partition_cols, ["run_start"], previous=previous_row("run_end")
        )
        .filter("run_start > previous.run_end + 1")
        .selectExpr(
            *partition_cols,
            "previous.run_end + 1 AS first_missing",
            "run_start - 1 AS last_missing",
            "run_start - previous.run_end - 1 AS missing",
        )
    )


def _row_id_from_key(tables: Sequence[Table]) -> Column:
    """Parse the row id from the message key, returning null if it is missing or invalid."""
    id_exprs = [
        when(
            col("table_name") == table.name,
            parse_json_strict(col("msg_key"), text_schema([table.key]))[table.key],
        )
        for table in tables
    ]
    return explode_outer(transform(array(coalesce(*id_exprs)), parse_integer))
