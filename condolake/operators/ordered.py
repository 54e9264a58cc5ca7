"""Skew-resistant window calculations.

An ordinary window sends all rows of a key to one task. :func:`scan_in_order` instead
range-partitions each hot key into buckets by sort order and runs the window within each
bucket. State needed from other buckets, such as the running total or the previous row,
comes from a one-row summary per bucket. The result is exact for any choice of range
bounds, and the rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from condolake.functions.compare import columns_equal
from condolake.operators.skew import HotKey, find_hot_keys, has_hot_key, key_hash
from condolake.runtime import materialize

_SAMPLES_PER_BUCKET = 20


@dataclass(frozen=True)
class Scan:
    """A window calculation that can be split across the range buckets of a key.

    Attributes:
        within: Computes the local value from the rows of one bucket.
        summary: Aggregates a bucket into a summary, given its rows' sort position.
        across: Computes a bucket's carry-over value, as a window over its key's summaries.
        combine: Merges the local and carry-over values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda position: F.sum(value),
        across=lambda total, window: F.sum(total).over(_preceding_frame(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def key_total(value: Column) -> Scan:
    """Build a scan for the sum of a non-null value over all rows of a key."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda position: F.sum(value),
        across=lambda total, window: F.sum(total).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum value over a key's preceding rows."""
    return Scan(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda position: F.max(value),
        across=lambda bucket_max, window: F.max(bucket_max).over(
            _preceding_frame(window)
        ),
        combine=greatest,
    )


def last_non_null(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda position: max_by(value, when(value.isNotNull(), position)),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def previous_row(*columns: str) -> Scan:
    """Build a lag scan: a struct of ``columns`` from the previous row, null in a key's first."""
    row = struct(*columns)
    return Scan(
        within=lambda window: lag(row).over(window),
        summary=lambda position: max_by(row, position),
        across=lambda last, window: lag(last).over(window),
    )


def next_row(*columns: str) -> Scan:
    """Build a lead scan: a struct of ``columns`` from the next row, null in a key's last."""
    row = struct(*columns)
    return Scan(
        within=lambda window: lead(row).over(window),
        summary=lambda position: min_by(row, position),
        across=lambda first, window: lead(first).over(window),
    )


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    stored: bool = False,
    **scans: Scan,
) -> DataFrame:
    """Add one column per named scan, computed over each key's rows in ascending ``order``.

    Args:
        order: Non-null integer or date columns that together are unique within a key.
        stored: Whether ``rows`` is a plain table scan. The input is read several times,
            so any other input is materialized to the shared directory first.
    """
    position = array(key_hash(keys), *[_as_number(rows, name) for name in order])
    rows = rows if stored else materialize(rows)
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    is_hot = has_hot_key(keys, hot_keys)
    bounds = _choose_range_bounds(rows.filter(is_hot).select(position), hot_keys)
    bucketed = rows.withColumn(
        "_piece", when(is_hot, _bucket_index(position, bounds)).otherwise(0)
    )

    # One row per bucket, so at most a few per shuffle partition regardless of input size.
    summaries = (
        bucketed.filter(is_hot)
        .groupBy(*keys, "_piece")
        .agg(*[scan.summary(position).alias(name) for name, scan in scans.items()])
    )
    summary_window = Window.partitionBy(*keys).orderBy("_piece")
    carry = summaries.withColumns(
        {name: scan.across(col(name), summary_window) for name, scan in scans.items()}
    )

    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(*order)
    local = bucketed.withColumns(
        {name: scan.within(bucket_window) for name, scan in scans.items()}
    )
    same_bucket = columns_equal("own", "received", [*keys, "_piece"])
    joined = local.alias("own").join(
        broadcast(carry.alias("received")), same_bucket, "left"
    )
    return joined.select(
        *[f"own.`{name}`" for name in rows.columns],
        *[
            scan.combine(col(f"own.{name}"), col(f"received.{name}")).alias(name)
            for name, scan in scans.items()
        ],
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _as_number(rows: DataFrame, name: str) -> Column:
    data_type = rows.schema[name].dataType
    if isinstance(data_type, DateType):
        return unix_date(name)
    if isinstance(data_type, IntegralType):
        return col(name)
    raise TypeError(
        f"cannot order by {name}: {data_type.simpleString()} is no integer or date"
    )


def _choose_range_bounds(
    positions: DataFrame, hot_keys: Sequence[HotKey]
) -> list[list[int]]:
    """Choose bounds that split the hot rows evenly, using a fixed sample size per bucket."""
    target_samples = _SAMPLES_PER_BUCKET * sum(key.pieces for key in hot_keys)
    fraction = min(1.0, target_samples / sum(key.rows for key in hot_keys))
    sample = sorted(
        positions.sample(fraction=fraction, seed=0).toArrow().column(0).to_pylist()
    )
    return sample[:: max(1, len(sample) * _SAMPLES_PER_BUCKET // target_samples)]


def _bucket_index(position: Column, bounds: Sequence[Sequence[int]]) -> Column:
    """Count the sorted bounds at or before ``position`` using binary search."""
    if not bounds:
        return lit(0)
    literals = (
        "array(" + ",".join(f"{number}L" for number in bound) + ")" for bound in bounds
    )
    bounds_array = expr(f"array({','.join(literals)})")
    steps = array(*[lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = try_element_at(bounds_array, index + step) <= position
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)
