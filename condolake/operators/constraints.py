"""Check lake data against the database's not-null, length, primary key and foreign key constraints.

Unlike the database, Parquet does not enforce them, and messages can be lost, duplicated or
corrupted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, length, when

from condolake.functions.compare import any_of
from condolake.model import Field, Table
from condolake.operators.frames import union_all
from condolake.operators.skew import skew_aware_join

Rule = tuple[str, str, str]


def count_violations(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count ``violations`` per ``table_name``, ``rule`` and ``column_name``.

    Every rule gets a row, even if it has no violations. A foreign key is checked only if its
    parent table is in ``table_dfs``.
    """
    count_dfs = [_row_violations(df, table) for table, df in table_dfs.items()]
    count_dfs += [_key_violations(table, table_dfs) for table in table_dfs]
    return union_all(count_dfs)


def validate_rows(
    df: DataFrame,
    table: Table,
    parent_dfs: Mapping[str, DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a ``verdict`` column with the first rule each typed row violates, or ``valid``.

    Args:
        df: One row per id.
        parent_dfs: Maps each parent table's name to the ``row_id`` and ``verdict`` of its rows.
            Rejection cascades from a parent row to the rows that reference it.
        sample_from: See :func:`~condolake.operators.skew.skew_aware_join`.
    """
    parent_flags = []
    for field in table.foreign_keys:
        flag = f"{field.name}_is_valid"
        parent_df = parent_dfs[field.parent].selectExpr(
            f"row_id AS {field.name}", f"verdict = 'valid' AS {flag}"
        )
        df = skew_aware_join(
            df,
            parent_df,
            [field.name],
            "left",
            spread_by=[table.key],
            sample_from=sample_from,
        )
        parent_flags.append(flag)
    validation_status = (
        when(any_of(map(isnull, table.columns)), "null_value")
        .when(
            any_of(
                _exceeds_max_length(field) for field in table.fields if field.max_length
            ),
            "too_long",
        )
        .when(any_of(map(isnull, parent_flags)), "missing_parent")
        .when(any_of(~col(flag) for flag in parent_flags), "rejected_parent")
        .otherwise("valid")
    )
    return df.select(*table.columns, validation_status.alias("verdict"))


def _exceeds_max_length(field: Field) -> Column:
    return length(field.name) > field.max_length


def _row_violations(df: DataFrame, table: Table) -> DataFrame:
    counts = {
        (table.name, "not_null", name): count_if(isnull(name)) for name in table.columns
    }
    for field in table.fields:
        if field.max_length:
            counts[table.name, "max_length", field.name] = count_if(
                _exceeds_max_length(field)
            )
    return _aggregate_rule_counts(df, counts)


def _key_violations(parent: Table, table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Check a primary key and the foreign keys referencing it in one aggregation, with no join."""
    foreign_keys = [
        (table, field.name)
        for table in table_dfs
        for field in table.foreign_keys
        if field.parent == parent.name
    ]
    key_columns = [(parent, parent.key), *foreign_keys]
    ids_df = union_all(
        table_dfs[table].selectExpr(f"`{column}` AS id", f"{index} AS use")
        for index, (table, column) in enumerate(key_columns)
    )
    id_counts_df = (
        ids_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *[
                expr(f"count_if(use = {index}) AS rows_{index}")
                for index in range(len(key_columns))
            ]
        )
    )
    counts = {
        (parent.name, "primary_key", parent.key): expr("sum(greatest(rows_0 - 1, 0))")
    }
    for index, (table, column) in enumerate(foreign_keys, start=1):
        counts[table.name, "foreign_key", column] = expr(
            f"sum(IF(rows_0 = 0, rows_{index}, 0))"
        )
    return _aggregate_rule_counts(id_counts_df, counts)


def _aggregate_rule_counts(df: DataFrame, counts: Mapping[Rule, Column]) -> DataFrame:
    totals_df = df.agg(
        *[count.alias(f"n{index}") for index, count in enumerate(counts.values())]
    )
    stack_args = ", ".join(
        f"'{table}', '{rule}', '{column}', coalesce(n{index}, 0)"
        for index, (table, rule, column) in enumerate(counts)
    )
    return totals_df.selectExpr(
        f"stack({len(counts)}, {stack_args}) AS (table_name, rule, column_name, violations)"
    )
