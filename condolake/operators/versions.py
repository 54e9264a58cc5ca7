"""Deduplicate rows by key.

These operators use aggregations rather than windows: with partial aggregation, each task
shuffles at most one row per key, regardless of the number of versions or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, max_by, min_by, struct

from condolake.model import Table
from condolake.operators.flat import POSITION_COLUMNS

# The order in which the versions of a row entered the raw layer.
ARRIVAL_ORDER = ("msg_ts", "msg_partition", "msg_offset")


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the full row with the maximum ``order`` for each key, plus ``extra_aggs``."""
    return _select_row_per_key(max_by, df, keys, order, extra_aggs)


def least_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the full row with the minimum ``order`` for each key, plus ``extra_aggs``."""
    return _select_row_per_key(min_by, df, keys, order, extra_aggs)


def drop_null_ids(raw: DataFrame, table: Table) -> DataFrame:
    """Drop raw rows with a null primary key."""
    return raw.filter(isnotnull(table.key))


def latest_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Return the latest version of each id, keeping only the source columns present in ``raw``."""
    latest = greatest_per_key(drop_null_ids(raw, table), [table.key], ARRIVAL_ORDER)
    return latest.select(*[name for name in table.columns if name in raw.columns])


def one_row_per_message(raw: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset, even if other columns, such as the run tag, differ.

    Rows without an offset predate offset tracking. They are all kept, because identical
    rows may be different messages.
    """
    has_offset = isnotnull("msg_offset")
    deduplicated = least_per_key(raw.filter(has_offset), POSITION_COLUMNS, raw.columns)
    return raw.filter(~has_offset).unionByName(deduplicated)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    # Spark sorts these groups, which is faster if the first key is not a low-cardinality string.
    dtypes = dict(df.dtypes)
    grouped = df.groupBy(*sorted(keys, key=lambda name: dtypes[name] == "string"))
    selected = grouped.agg(
        agg_func(values, struct(*order)).alias("picked"), *extra_aggs
    )
    return selected.select(*keys, "picked.*", *selected.columns[len(keys) + 1 :])
