"""Build a row-level change log from CDC envelopes and derive table state from it.

A *change message* is a parseable envelope with a known operation, a log position (``lsn``),
a commit time and a row id. Messages with the same table, row id and ``lsn`` are duplicate
deliveries of one *change*. A row's changes are ordered by ``lsn`` alone, never by arrival.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, count, expr, lit, when

from condolake.functions.once import evaluate_columns_once
from condolake.functions.utc import midnight_ms
from condolake.functions.wire import parse_integer
from condolake.model import ENVELOPE_FEED, TABLES, Feed, Table, all_columns, all_fields
from condolake.operators.envelopes import (
    mask_other_table_columns,
    parse_table_envelopes,
    typed_columns,
)
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.versions import greatest_per_key, least_per_key

ROW_KEY = ("table_name", "row_id")
CHANGE_KEY = (*ROW_KEY, "lsn")


def parse_envelopes(
    messages_df: DataFrame,
    tables: Sequence[Table] = TABLES,
    feed: Feed = ENVELOPE_FEED,
    images: Sequence[str] = (),
) -> DataFrame:
    """Extract each message's change metadata, recording any validation error in ``fault``.

    The added columns are ``table_name``, ``row_id``, ``lsn``, ``op``, ``commit_ms`` and
    ``fault``, plus a struct of strings for each of ``before`` and ``after`` listed in ``images``.
    """
    image_fields = {
        image: (
            all_columns(tables) if image in images else sorted({t.key for t in tables})
        )
        for image in ("before", "after")
    }
    parsed_df = parse_table_envelopes(
        messages_df, tables, feed, source=["lsn", "ts_ms"], **image_fields
    )
    row_id_cases = " ".join(
        f"WHEN '{table.name}' THEN IF(envelope.op = 'd', "
        f"envelope.before.`{table.key}`, envelope.after.`{table.key}`)"
        for table in tables
    )
    change_metadata = evaluate_columns_once(
        parse_integer(expr(f"CASE table_name {row_id_cases} END")).alias("row_id"),
        parse_integer(col("envelope.source.lsn")).alias("lsn"),
        col("envelope.op"),
        parse_integer(col("envelope.source.ts_ms")).alias("commit_ms"),
    )
    enriched_df = parsed_df.select("*", change_metadata).withColumns(
        {
            image: mask_other_table_columns(f"envelope.{image}", tables)
            for image in images
        }
    )
    fault = expr("""
        CASE WHEN envelope IS NULL THEN 'unreadable'
             WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
             WHEN lsn IS NULL OR commit_ms IS NULL THEN 'bad_position'
             WHEN row_id IS NULL THEN 'no_row_id'
        END""")
    return enriched_df.withColumn("fault", fault).drop("envelope")


def change_messages(
    messages_df: DataFrame,
    tables: Sequence[Table] = TABLES,
    feed: Feed = ENVELOPE_FEED,
    images: Sequence[str] = (),
) -> DataFrame:
    """Return the valid messages from :func:`parse_envelopes`, including duplicates."""
    return (
        parse_envelopes(messages_df, tables, feed, images)
        .filter("fault IS NULL")
        .drop("fault")
    )


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Keep the message with the lowest partition and offset for each change."""
    return least_per_key(changes_df, CHANGE_KEY, POSITION_COLUMNS)


def build_change_log(
    messages_df: DataFrame,
    tables: Sequence[Table] = TABLES,
    feed: Feed = ENVELOPE_FEED,
    images: Sequence[str] = ("after",),
    where: Column | None = None,
) -> DataFrame:
    """Build a deduplicated change log with ``op``, ``commit_ms`` and the requested row images.

    Args:
        where: Filter applied after deduplication. Messages that fail it still take part in
            deduplication, but are shuffled without their images.
    """
    predicate = lit(True) if where is None else where
    image_columns = [when(predicate, col(image)).alias(image) for image in images]
    changes_df = change_messages(messages_df, tables, feed, images)
    projected_df = changes_df.select(
        *CHANGE_KEY, "op", "commit_ms", *image_columns, *POSITION_COLUMNS
    )
    return deduplicate_changes(projected_df).filter(predicate).drop(*POSITION_COLUMNS)


def committed_before(cutoff_date: date) -> Column:
    return col("commit_ms") < midnight_ms(cutoff_date)


def first_sent() -> list[Column]:
    """Return sort keys whose maximum is the duplicate with the lowest partition and offset."""
    return [bitwise_not(name) for name in POSITION_COLUMNS]


def change_sort_keys() -> list[Column]:
    """Return sort keys whose maximum is a row's latest change; :func:`first_sent` breaks ties."""
    return [col("lsn"), *first_sent()]


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each row's latest change directly from change messages, in a single shuffle."""
    projected_df = changes_df.select(*CHANGE_KEY, "op", "after", *POSITION_COLUMNS)
    return greatest_per_key(projected_df, ROW_KEY, change_sort_keys()).drop(
        *POSITION_COLUMNS
    )


def get_latest_changes_from_log(change_log_df: DataFrame) -> DataFrame:
    """Return each row's latest change from full or filtered :func:`build_change_log` output."""
    return greatest_per_key(change_log_df, ROW_KEY, ["lsn"])


def filter_by_table(changes_df: DataFrame, table: Table) -> DataFrame:
    return changes_df.filter(col("table_name") == table.name)


def decode_after_image(
    changes_df: DataFrame, table: Table, *extra_columns: Column | str
) -> DataFrame:
    """Decode the table's changes into typed rows plus ``extra_columns``. Deletes keep their id."""
    row_id = col("row_id").alias(table.key)
    value_columns = typed_columns("after", table.fields[1:])
    return filter_by_table(changes_df, table).select(
        row_id, *value_columns, *extra_columns
    )


def get_active_rows(
    latest_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Decode the latest changes into typed rows plus ``extra_columns``, excluding deletes."""
    return decode_after_image(latest_df.filter("op != 'd'"), table, *extra_columns)


def deleted_ids(
    messages_df: DataFrame, table: Table, feed: Feed = ENVELOPE_FEED
) -> DataFrame:
    """Return the row ids whose latest change is a delete, as the table's primary key column."""
    changes_df = change_messages(messages_df, [table], feed).select(
        "row_id", "lsn", "op", *POSITION_COLUMNS
    )
    latest_df = greatest_per_key(changes_df, ["row_id"], change_sort_keys())
    return latest_df.filter("op = 'd'").select(col("row_id").alias(table.key))


def apply_changes(base_df: DataFrame, latest_df: DataFrame, table: Table) -> DataFrame:
    """Apply each row's latest change to a typed table as an upsert or a delete."""
    changed_ids_df = filter_by_table(latest_df, table).select(
        col("row_id").alias(table.key)
    )
    return base_df.join(changed_ids_df, table.key, "left_anti").unionByName(
        get_active_rows(latest_df, table)
    )


def net_changes(
    change_log_df: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Reduce the change log to at most one equivalent insert, update or delete per row.

    Rows that were both inserted and deleted within the log are omitted.
    """
    latest_df = greatest_per_key(
        change_log_df,
        ROW_KEY,
        ["lsn"],
        count("*").alias("changes"),
        expr("min_by(op IN ('u', 'd'), lsn)").alias("existed"),
    )
    return (
        latest_df.filter("existed OR op != 'd'")
        .withColumn("after", expr("IF(op = 'd', NULL, after)"))
        .select(
            *ROW_KEY,
            expr("IF(op = 'd', 'delete', IF(existed, 'update', 'insert'))").alias(
                "net_op"
            ),
            "changes",
            col("lsn").alias("last_lsn"),
            *typed_columns("after", all_fields(tables)),
        )
    )


def drop_superseded(changes_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep all changes from ``cutoff_date`` onward, plus each row's latest change before it.

    That change is kept even if it is a delete, so a stale redelivery cannot restore the row.
    """
    # A row's older changes share a null key and compact to one; recent ones are keyed by LSN.
    compaction_key = when(~committed_before(cutoff_date), col("lsn"))
    keyed_df = deduplicate_changes(changes_df).withColumn("slot", compaction_key)
    return greatest_per_key(keyed_df, [*ROW_KEY, "slot"], ["lsn"]).drop("slot")
