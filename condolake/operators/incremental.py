"""Incremental helpers that compare a batch against a much larger history without a full scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, percentile_approx, signum

from condolake.functions.compare import any_of
from condolake.operators.skew import fits_broadcast

_MAX_RANGES = 16
_LONG_LIMIT = 2**63


def compute_covering_ranges(batch: DataFrame, column: str) -> list[tuple[int, int]]:
    """Compute a small set of ranges that tightly cover the batch's values in an integer column.

    Values are bucketed by the logarithm of their distance from the median, giving at most about
    a thousand buckets. The ranges are split at the largest gaps between buckets.
    """
    values = batch.select(col(column).alias("value")).dropna()
    median = values.agg(percentile_approx("value", 0.5, 100)).scalar()
    distance = col("value").cast("double") - median
    bucket = signum(distance) * floor(10 * log1p(F.abs(distance)))
    grouped = values.withColumn("ring", bucket).groupBy("ring")
    bounds = sorted(
        row[1:] for row in grouped.agg(F.min("value"), F.max("value")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bounds)})
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]


def filter_to_batch_ranges(
    existing: DataFrame, batch: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter existing rows to the batch's covering ranges, each padded by ``margin``.

    The bounds from :func:`compute_covering_ranges` are pushed down to the Parquet scan, which
    skips files and pages outside them. A very late-arriving key therefore adds only its own range
    to the scan, rather than all history since that key.
    """
    range_predicates = (
        col(column).between(
            max(low - margin, -_LONG_LIMIT), min(high + margin, _LONG_LIMIT - 1)
        )
        for low, high in compute_covering_ranges(batch, column)
    )
    return existing.filter(any_of(range_predicates))


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], span: str
) -> DataFrame:
    """Return the batch rows whose ``keys`` are not already in ``existing``.

    If the batch's keys can be broadcast, the existing rows are filtered map-side, which avoids
    shuffling the history.

    Args:
        span: An integer key column that increases over time, used for data skipping by
            :func:`filter_to_batch_ranges`.
    """
    existing_keys = filter_to_batch_ranges(existing, batch, span).select(*keys)
    if not fits_broadcast(existing_keys):
        batch_keys = batch.select(*keys)
        if fits_broadcast(batch_keys):
            existing_keys = existing_keys.join(batch_keys, list(keys), "left_semi")
        existing_keys = existing_keys.distinct()
    return batch.join(existing_keys, list(keys), "left_anti").select(*batch.columns)


def to_signed_deltas(versions: DataFrame) -> DataFrame:
    """Unpivot differing ``old`` and ``new`` structs into rows with ``weight`` -1 and 1."""
    return (
        versions.filter("NOT old <=> new")
        .selectExpr("stack(2, old, -1L, new, 1L) AS (version, weight)")
        .filter("version IS NOT NULL")
        .select("version.*", "weight")
    )
