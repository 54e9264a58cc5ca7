"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.types import StructType

from condolake.model import Table, all_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_tables(
    dfs: Mapping[Table, DataFrame],
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Union source tables, selecting ``table_name``, ``before``, data columns, then ``after``."""
    combined = union_with_label(
        {table.name: df for table, df in dfs.items()}, "table_name"
    )
    return combined.select("table_name", *before, *all_columns(dfs), *after)


def with_row_ids(dfs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Copy each table's primary key into a ``row_id`` column."""
    return {table: df.withColumn("row_id", col(table.key)) for table, df in dfs.items()}


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame (e.g. table names) without starting Python workers."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(records))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)
