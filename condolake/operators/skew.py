"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed join only when both sides come straight from a shuffle
and nothing downstream relies on the join's partitioning. Even a join to the latest row
per id does not qualify, so this module detects and salts hot keys explicitly.

The session setting ``spark.condolake.hotKeyRows`` tunes this module and
:mod:`condolake.operators.ordered`: a key with fewer rows is never split (default 100,000).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from condolake.operators.frames import constant_rows

HOT_KEY_SETTING = "spark.condolake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLES_PER_HOT_KEY = 50
_PAIRS_PER_ROW = 50


@dataclass(frozen=True)
class HotKey:
    """A frequent key's :func:`key_hash`, estimated row count and number of buckets."""

    key_hash: int
    rows: float
    pieces: int


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def has_hot_key(keys: Sequence[str], hot_keys: Sequence[HotKey]) -> Column:
    return key_hash(keys).isin([key.key_hash for key in hot_keys])


def input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the files, or other plan leaves, that ``df`` is computed from."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_cost: int = 1
) -> list[HotKey]:
    """Find the most frequent keys in a sample of ``df``, at most one per shuffle partition.

    Any omitted key is below ``hotKeyRows`` or smaller than an average partition. The total
    bucket count is at most three times the partition count. Sampling only affects how work
    is distributed, never query results.

    Args:
        row_cost: The relative processing cost of one row. Higher values lower the threshold.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    threshold = max(
        2, int(conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))) // row_cost
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    top_keys = (
        df.select(key_hash(keys).alias("key_hash"))
        .sample(fraction=fraction, seed=0)
        .groupBy("key_hash")
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") >= threshold)
        .orderBy(desc("rows"))
        .take(num_partitions)
    )
    bucket_size = max(
        threshold / 4, sum(key.rows for key in top_keys) / (2 * num_partitions)
    )
    return [
        HotKey(key.key_hash, key.rows, math.ceil(key.rows / bucket_size))
        for key in top_keys
    ]


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Sequence[HotKey],
    spread_by: Sequence[str],
    hashed: bool = False,
) -> DataFrame:
    """Join after salting each hot key's facts and replicating its dimension row per salt value."""
    facts, dimension, salt_columns = _salt(
        facts, dimension, keys, hot_keys, spread_by, "_salt"
    )
    dimension = dimension.hint("shuffle_hash") if hashed else dimension
    return facts.join(dimension, [*keys, *salt_columns], how).drop(*salt_columns)


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join facts to a dimension that has one row per key, regardless of size or skew.

    A dimension within the broadcast threshold is left for Spark to broadcast. A larger one
    is shuffled, with the hot keys salted.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``facts`` that vary within a key, used to derive the salt.
        sample_from: A table that is cheaper to scan than ``facts`` and has the same hot keys.
        hashed: Use a shuffle hash join, built on the dimension, instead of a sort-merge join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched dimension rows: {how}")
    if fits_broadcast(dimension):
        return facts.join(dimension, list(keys), how)
    hot_keys = find_hot_keys(facts if sample_from is None else sample_from, keys)
    return salted_join(facts, dimension, keys, how, hot_keys, spread_by, hashed)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_by: Sequence[str],
    right_salt_by: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    Each side's hot keys are salted into buckets, and each pair of left and right buckets for
    a key is joined in its own task.
    """
    hot_left, hot_right = (
        find_hot_keys(side, keys, _PAIRS_PER_ROW) for side in (left, right)
    )
    left, right, left_salt = _salt(
        left, right, keys, hot_left, left_salt_by, "_grid_row"
    )
    right, left, right_salt = _salt(
        right, left, keys, hot_right, right_salt_by, "_grid_column"
    )
    return left.join(right, [*keys, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def _salt(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[HotKey],
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a join, returning both sides and the additional join keys."""
    if not hot_keys:
        return skewed, replicated, []
    if skewed.select(*keys).dtypes != replicated.select(*keys).dtypes:
        raise TypeError(
            f"equal values of {keys} hash alike only if their types are equal too"
        )
    bucket_counts = constant_rows(
        skewed.sparkSession,
        ({"_key_hash": key.key_hash, "_pieces": key.pieces} for key in hot_keys),
        "_key_hash bigint, _pieces int",
    )
    num_buckets = coalesce("_pieces", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key_hash", key_hash(keys))
        joined = hashed.join(broadcast(bucket_counts), "_key_hash", "left")
        return joined.withColumn(salt_col, salt).drop("_key_hash", "_pieces")

    row_salt = pmod(F.hash(*spread_by), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return with_salt(skewed, row_salt), with_salt(replicated, all_salts), [salt_col]
