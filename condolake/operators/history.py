"""Historical and point-in-time queries over the change log.

All operators take the output of :func:`~condolake.operators.changes.build_change_log`. The log
can be heavily skewed toward one row key, so ordered scans of a row's changes use ``scan_in_order``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from condolake.functions.utc import (
    DAY_MS,
    date_literal,
    epoch_ms_to_timestamp,
    midnight_ms,
    period_number,
)
from condolake.functions.wire import decode_decimal, parse_integer
from condolake.model import (
    MONEY_TOTAL,
    PROPERTIES,
    TABLES,
    TRANSACTIONS,
    Table,
    all_columns,
)
from condolake.operators.changes import (
    CHANGE_KEY,
    ROW_KEY,
    committed_before,
    get_active_rows,
    filter_by_table,
)
from condolake.operators.envelopes import typed_columns
from condolake.operators.ordered import (
    last_non_null,
    next_row,
    previous_row,
    running_sum,
    scan_in_order,
)
from condolake.operators.versions import greatest_per_key


def find_sequence_violations(
    change_log: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row.

    Requires both before and after images.
    """
    violation = expr("""
        CASE WHEN op = 'r' THEN NULL
             WHEN op = 'c' THEN IF(previous.op != 'd', 'double_insert', NULL)
             WHEN previous IS NULL THEN 'no_start'
             WHEN previous.op = 'd' THEN 'after_delete'
             WHEN has_old_values AND NOT before <=> previous.after THEN 'broken_chain'
        END""")
    return (
        _with_previous_change(change_log, tables)
        .select(
            *CHANGE_KEY,
            "op",
            col("previous.op").alias("previous_op"),
            violation.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def column_change_history(
    change_log: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings.

    If the before image has no old values, they are taken from the row's previous change.
    Requires both before and after images.
    """
    updates = (
        _with_previous_change(change_log, tables)
        .filter("op = 'u' AND (has_old_values OR previous.op != 'd')")
        .withColumn("old", expr("IF(has_old_values, before, previous.after)"))
    )
    column_structs = ", ".join(
        f"struct('{name}' AS column_name, old.`{name}` AS old_value, after.`{name}` AS new_value)"
        for name in all_columns(tables)
    )
    key_cases = " ".join(f"WHEN '{table.name}' THEN '{table.key}'" for table in tables)
    return (
        updates.selectExpr(*CHANGE_KEY, "commit_ms", f"inline(array({column_structs}))")
        .filter(
            f"NOT old_value <=> new_value AND column_name != CASE table_name {key_cases} END"
        )
        .select(*CHANGE_KEY, "column_name", "commit_ms", "old_value", "new_value")
    )


def version_history(change_log: DataFrame, table: Table) -> DataFrame:
    """Build the table's SCD Type 2 history, with version numbers and validity periods.

    No-op changes do not create a new version. A delete closes the current version.
    """
    states = filter_by_table(change_log, table).select(
        "row_id",
        "lsn",
        "commit_ms",
        when(col("op") != "d", struct(*typed_columns("after", table.fields[1:]))).alias(
            "state"
        ),
    )
    state_changes = (
        scan_in_order(states, ["row_id"], ["lsn"], previous=previous_row("state"))
        .filter("NOT state <=> previous.state")
        .drop("previous")
    )
    versions = scan_in_order(
        state_changes,
        ["row_id"],
        ["lsn"],
        version=running_sum(isnotnull("state").cast("bigint")),
        closing=next_row("lsn", "commit_ms"),
    )
    return versions.filter("state IS NOT NULL").select(
        col("row_id").alias(table.key),
        "version",
        "state.*",
        col("lsn").alias("from_lsn"),
        col("closing.lsn").alias("to_lsn"),
        epoch_ms_to_timestamp(col("commit_ms")).alias("valid_from"),
        epoch_ms_to_timestamp(col("closing.commit_ms")).alias("valid_to"),
        isnull("closing").alias("is_current"),
    )


def table_as_of(change_log: DataFrame, table: Table, days: Sequence[date]) -> DataFrame:
    """Return typed table snapshots as of the start of each day, labeled by ``snapshot_date``."""
    dates = array(
        *[when(committed_before(day), date_literal(day)) for day in set(days)]
    )
    exploded = filter_by_table(change_log, table).withColumn(
        "snapshot_date", explode(dates)
    )
    latest_changes = greatest_per_key(
        exploded.filter("snapshot_date IS NOT NULL"),
        ["snapshot_date", *ROW_KEY],
        ["lsn"],
    )
    return get_active_rows(latest_changes, table, "snapshot_date")


def with_property_as_of(change_log: DataFrame) -> DataFrame:
    """Enrich each inserted transaction with its property's latest state before the insert's LSN.

    This as-of join avoids generating row pairs by ordering property changes and transactions on
    one timeline per property and forward-filling the latest property change.
    """
    is_property = col("table_name") == PROPERTIES.name
    is_transaction_insert = (col("table_name") == TRANSACTIONS.name) & (
        col("op") == "c"
    )
    state = struct(
        col("lsn").alias("property_lsn"), *typed_columns("after", PROPERTIES.fields[1:])
    )
    timeline = change_log.filter(is_property | is_transaction_insert).select(
        when(is_property, col("row_id"))
        .otherwise(parse_integer(col("after.imovel_id")))
        .alias("imovel_id"),
        "lsn",
        # Transactions sort first on LSN ties, so they only match strictly earlier changes.
        is_property.cast("int").alias("side"),
        "row_id",
        decode_decimal(col("after.valor_transacao")).alias("valor_transacao"),
        when(is_property, struct(when(col("op") != "d", state).alias("state"))).alias(
            "change"
        ),
    )
    forward_filled = scan_in_order(
        timeline,
        ["imovel_id"],
        ["lsn", "side", "row_id"],
        known=last_non_null(col("change")),
    )
    return forward_filled.filter("side = 0").selectExpr(
        "row_id AS transacao_id", "lsn", "imovel_id", "valor_transacao", "known.state.*"
    )


def daily_stock(change_log: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute the end-of-day count and total valuation of active properties per type.

    Each state emits a positive delta for its type on its start day and a negative delta on its
    end day, so cost scales with the number of changes rather than properties times days. Each
    window partition holds at most one row per day of the period.
    """
    num_days = (last_day - first_day).days + 1
    elapsed_ms = greatest("commit_ms", lit(midnight_ms(first_day))) - midnight_ms(
        first_day
    )
    changes = (
        filter_by_table(change_log, PROPERTIES)
        .filter(committed_before(last_day + timedelta(days=1)))
        .withColumn("day", period_number(elapsed_ms, DAY_MS).cast("int"))
        .select("row_id", "day", "lsn", "op", "after.tipo", "after.valor")
    )
    property_window = Window.partitionBy("row_id").orderBy("day")
    states = (
        greatest_per_key(changes, ["row_id", "day"], ["lsn"])
        .withColumn("newest_lsn", F.max("lsn").over(property_window))
        .filter("lsn = newest_lsn")
        .withColumn("until", lead("day", default=num_days).over(property_window))
        .filter("op != 'd'")
        .withColumn("valor", decode_decimal(col("valor")))
    )
    daily_deltas = (
        states.selectExpr("tipo", "valor", "stack(2, day, 1, until, -1) AS (day, sign)")
        .groupBy("tipo", "day")
        .agg(
            F.sum("sign").alias("properties"),
            expr("sum(IF(valor IS NULL, 0, sign))").alias("valued"),
            expr("sum(IF(sign > 0, valor, -valor))").alias("valuation"),
        )
    )
    type_window = Window.partitionBy("tipo").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "until": lead("day", default=num_days).over(type_window),
            **{
                name: F.sum(name).over(type_window)
                for name in ("properties", "valued", "valuation")
            },
        }
    )
    return (
        running_totals.filter("properties > 0")
        .withColumn("day", expr("explode(sequence(day, until - 1))"))
        .select(
            date_add(date_literal(first_day), "day").alias("stock_date"),
            "tipo",
            "properties",
            expr("IF(valued > 0, valuation, NULL)")
            .cast(MONEY_TOTAL)
            .alias("total_valuation"),
        )
    )


def _with_previous_change(change_log: DataFrame, tables: Sequence[Table]) -> DataFrame:
    lagged = scan_in_order(
        change_log, ROW_KEY, ["lsn"], previous=previous_row("op", "after")
    )
    return lagged.withColumn("has_old_values", _has_old_values(tables))


def _has_old_values(tables: Sequence[Table]) -> Column:
    """Check whether the before image has a non-null value in any non-key column."""
    cases = []
    for table in tables:
        coalesce_args = "".join(f"before.`{name}`, " for name in table.value_columns)
        cases.append(
            f"WHEN '{table.name}' THEN coalesce({coalesce_args}NULL) IS NOT NULL"
        )
    return expr(f"CASE table_name {' '.join(cases)} END")
