"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
)

from condolake.operators.skew import find_hot_keys, has_hot_key
from condolake.runtime import materialize, scratch_scope

# Window functions buffer each group, so their skew threshold is much lower than a join's.
WINDOW_ROW_COST = 100

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def with_bytes(data: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``func(data)`` with the binary value bound to a lambda variable.

    Use this for array functions that read the value once per element. Each read from a row copies
    the whole value, which is quadratic for long texts, whereas lambda variables are not copied.
    """
    return get(transform(array(data), func), 0)


def pack_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add temporary columns, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *[expr.alias(name) for name, expr in temp_columns.items()],
    )


def unpack_rows(packed: DataFrame, *column_names: str) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing fields with the named temporary columns."""
    row = col("row")
    for name in column_names:
        row = row.withField(name, col(name))
    return packed.select(row.alias("row")).select("row.*")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregate columns computed over the rows with the same non-null ``keys``.

    Non-skewed groups use a window function. Hot keys are never shuffled to a single task: they are
    aggregated map-side, and their totals, at most one per shuffle partition, are broadcast back.
    ``rows`` is scanned several times, so it should be materialized.
    """
    group_window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(group_window) for name, expr in aggregates.items()}
    hot_keys = find_hot_keys(rows, keys, WINDOW_ROW_COST)
    is_hot = has_hot_key(keys, hot_keys)
    skewed_rows = rows.filter(is_hot)
    totals = skewed_rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    non_skewed_rows = rows.filter(~is_hot).withColumns(window_exprs)
    return non_skewed_rows.unionByName(skewed_rows.join(broadcast(totals), list(keys)))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables.

    Shuffle cleanup is enabled for the duration, so Spark deletes each step's shuffle files once
    its result is materialized. Otherwise they would accumulate until the next garbage collection.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        with scratch_scope(spark):
            return outer_context.run(materialize, compute())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
