"""Data quality audits for the raw layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    expr,
    length,
    lit,
    struct,
    when,
)

from condolake.functions.wire import decode_text, is_day_number, is_encoded_decimal
from condolake.model import PROPERTIES, TRANSACTIONS, FieldKind, Table
from condolake.operators.flat import POSITION_COLUMNS
from condolake.operators.frames import constant_rows, union_with_label
from condolake.operators.marts import count_per_condominium
from condolake.operators.versions import ARRIVAL_ORDER, drop_null_ids, latest_rows

_FORMAT_VALIDATORS = {
    FieldKind.DATE: is_day_number,
    FieldKind.AMOUNT: is_encoded_decimal,
}


def has_encoded_columns(table: Table) -> bool:
    return any(field.kind in _FORMAT_VALIDATORS for field in table.fields)


def find_undecodable_values(raw: DataFrame, table: Table) -> DataFrame:
    """Return the non-null dates and amounts that decode to null, deduplicated per message."""
    checks = []
    for field in table.fields:
        if field.kind in _FORMAT_VALIDATORS:
            text = col(field.name)
            reason = when(
                _FORMAT_VALIDATORS[field.kind](text), "out_of_range"
            ).otherwise("bad_format")
            error = struct(
                lit(field.name).alias("column_name"),
                col(table.key).alias("row_id"),
                text.alias("wire_value"),
                reason.alias("reason"),
            )
            checks.append(
                when(text.isNotNull() & decode_text(text, field.kind).isNull(), error)
            )
    errors = raw.select(*POSITION_COLUMNS, explode_outer(array(*checks)).alias("cell"))
    return (
        errors.filter("cell IS NOT NULL").select(*POSITION_COLUMNS, "cell.*").distinct()
    )


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute exact null and distinct counts, length range and mode for each source column."""
    unpivoted = {}
    for table, df in tables.items():
        stack_args = ", ".join(
            f"'{name}', CAST(`{name}` AS string)" for name in table.columns
        )
        unpivoted[table.name] = df.selectExpr(
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, value)",
            "1L AS rows",
        )
    values = union_with_label(unpivoted, "table_name")
    # Add a zero-count row per column so that empty tables still appear in the profile.
    placeholders = constant_rows(
        values.sparkSession,
        (
            {"table_name": table.name, "column_name": name, "rows": 0}
            for table in tables
            for name in table.columns
        ),
        "table_name string, column_name string, value string, rows bigint",
    )
    return (
        values.unionByName(placeholders)
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr("sum(IF(value IS NULL, rows, 0))").alias("null_rows"),
            count("value").alias("distinct_values"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            expr("min(IF(value IS NULL, NULL, struct(-rows AS rarity, value)))").alias(
                "top"
            ),
        )
        .selectExpr(
            "*", "top.value AS top_value", "coalesce(-top.rarity, 0) AS top_rows"
        )
        .drop("top")
    )


def mart_overcount(raw_transactions: DataFrame, raw_properties: DataFrame) -> DataFrame:
    """Compare each condominium's logged transaction count with its count from latest rows only."""
    logged_counts = count_per_condominium(
        drop_null_ids(raw_transactions, TRANSACTIONS), raw_properties
    )
    transactions = raw_transactions.select("transacao_id", "imovel_id", *ARRIVAL_ORDER)
    properties = raw_properties.select("imovel_id", "condominio_id", *ARRIVAL_ORDER)
    latest_counts = count_per_condominium(
        latest_rows(transactions, TRANSACTIONS), latest_rows(properties, PROPERTIES)
    )
    count_col = "total_transacoes_por_condominio"
    return (
        union_with_label({"logged": logged_counts, "latest": latest_counts}, "basis")
        .groupBy("condominio_id")
        .agg(
            expr(f"sum(IF(basis = 'logged', {count_col}, 0))").alias(
                "logged_transactions"
            ),
            expr(f"sum(IF(basis = 'latest', {count_col}, 0))").alias(
                "latest_transactions"
            ),
        )
        .withColumn("excess", expr("logged_transactions - latest_transactions"))
    )
