"""Reconciliation between change logs, exports and snapshots of the same table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    max_by,
    struct,
    when,
)

from condolake.functions.compare import differing_columns
from condolake.functions.once import evaluate_columns_once
from condolake.model import Table
from condolake.operators.changes import ROW_KEY, filter_by_table
from condolake.operators.envelopes import typed_columns
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.frames import constant_rows, union_with_label, union_all
from condolake.operators.versions import ARRIVAL_ORDER, drop_null_ids


def check_row_growth(
    exports: Mapping[Table, DataFrame], change_log: DataFrame
) -> DataFrame:
    """Check that applying the log changes each table's row count by inserts minus deletes."""
    exported_ids = union_with_label(
        {
            table.name: df.selectExpr(f"`{table.key}` AS row_id", "true AS exported")
            for table, df in exports.items()
        },
        "table_name",
    )
    placeholders = constant_rows(
        change_log.sparkSession,
        ({"table_name": table.name} for table in exports),
        "table_name string",
    )
    row_stats = (
        union_all(
            [exported_ids, change_log.select(*ROW_KEY, "lsn", "op"), placeholders]
        )
        .groupBy(*ROW_KEY)
        .agg(
            bool_or("exported").alias("exported"),
            expr("max_by(op != 'd', lsn)").alias("left_alive"),
            expr("count_if(op = 'c')").alias("inserts"),
            expr("count_if(op = 'd')").alias("deletes"),
        )
    )
    return (
        row_stats.groupBy("table_name")
        .agg(
            count_if("exported").alias("rows_before"),
            count_if(coalesce("left_alive", "exported")).alias("rows_after"),
            F.sum("inserts").alias("inserts"),
            F.sum("deletes").alias("deletes"),
        )
        .withColumn("expected_growth", expr("inserts - deletes"))
        .withColumn("as_expected", expr("rows_after - rows_before = expected_growth"))
    )


def compare_log_with_export(
    latest_changes: DataFrame,
    export: DataFrame,
    table: Table,
    log_is_complete: bool = True,
) -> DataFrame:
    """Return the ids whose latest change does not match the export, with mismatch details.

    Args:
        log_is_complete: Whether the log began with a full snapshot of the table. If not,
            exported rows that are absent from the log are not reported as mismatches.
    """
    replayed = filter_by_table(latest_changes, table).select(
        "row_id",
        when(col("op") != "d", struct(*typed_columns("after", table.fields))).alias(
            "logged"
        ),
    )
    exported = export.select(
        col(table.key).alias("row_id"), struct(*table.columns).alias("exported")
    )
    status = expr("""
        CASE WHEN logged IS NULL THEN 'only_in_export'
             WHEN exported IS NULL THEN 'only_in_log'
             ELSE 'different'
        END""")
    diff_columns = differing_columns("logged", "exported", table.columns)
    return (
        replayed.join(exported, "row_id", "full" if log_is_complete else "left")
        .filter("NOT logged <=> exported")
        .select(
            "row_id",
            status.alias("status"),
            when(status == "different", diff_columns).alias("differing_columns"),
        )
    )


def missing_from_export(raw: DataFrame, export: DataFrame, table: Table) -> DataFrame:
    """Return raw ids no longer in the database, with counts and first and last seen times."""
    id_stats = (
        drop_null_ids(raw, table)
        .groupBy(table.key)
        .agg(
            count("*").alias("raw_rows"),
            count_distinct(*POSITION_COLUMNS).alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    return id_stats.join(export, table.key, "left_anti").withColumnRenamed(
        table.key, "row_id"
    )


def changed_since(raw: DataFrame, table: Table, in_old_snapshot: Column) -> DataFrame:
    """Return the ids that were added, or whose latest row changed, after an earlier snapshot.

    A snapshot of an append-only log is a subset of every later one, so one aggregation over
    the log finds both versions of each row.
    """
    row = struct(*[col(name).cast("string").alias(name) for name in table.columns])
    arrival_order = struct(*ARRIVAL_ORDER)
    versions = (
        drop_null_ids(raw, table)
        .groupBy(col(table.key).alias("row_id"))
        .agg(
            max_by(row, when(in_old_snapshot, arrival_order)).alias("old"),
            max_by(row, arrival_order).alias("new"),
        )
    )
    # Identical strings decode to identical values, so only decode rows whose strings differ.
    typed = [
        struct(*typed_columns(side, table.fields)).alias(side)
        for side in ("old", "new")
    ]
    decoded = versions.filter("NOT old <=> new").select(
        "row_id", isnull("old").alias("added"), evaluate_columns_once(*typed)
    )
    diff_columns = differing_columns("old", "new", table.columns)
    return decoded.filter("added OR NOT old <=> new").select(
        "row_id",
        expr("IF(added, 'added', 'changed')").alias("status"),
        when(~col("added"), diff_columns).alias("changed_columns"),
    )
