"""Approximate aggregations using mergeable sketches whose size does not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    trunc,
    try_subtract,
    unix_millis,
)

from condolake.functions.utc import utc_date
from condolake.model import MONEY
from condolake.operators.reports import join_properties

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
HLL_LOG_REGISTERS = 14
# This sketch size keeps the quantile rank error within 0.15% with 99% confidence.
KLL_ITEMS = 2000
MERGING_TASKS = 256


def buyer_sketches(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Count transactions and build a HyperLogLog ``sketch`` of buyers per condominium and month."""
    return (
        join_properties(transactions, properties, "condominio_id")
        .groupBy("condominio_id", trunc("data_transacao", "month").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("morador_id", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by condominium, by month, by both and overall; null means "all"."""
    return sketches.cube("condominio_id", "month_start").agg(
        F.sum("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def amount_quantiles(transactions: DataFrame, properties: DataFrame) -> DataFrame:
    """Estimate transaction amount quantiles per property type and year."""
    amounts = join_properties(transactions, properties, "tipo").selectExpr(
        "tipo",
        "year(data_transacao) AS transaction_year",
        "bigint(valor_transacao * 100) AS cents",
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    return quantiles(
        amounts, ["tipo", "transaction_year"], "cents", probabilities
    ).select(
        "tipo",
        "transaction_year",
        col("size").alias("transactions"),
        *[expr(f"{name} * 0.01").cast(MONEY).alias(name) for name in probabilities],
    )


def capture_lag(events: DataFrame) -> DataFrame:
    """Summarize commit-to-broker lag per table and day, excluding the initial snapshot."""
    lags = events.filter("op != 'r'").select(
        "table_name",
        utc_date("msg_ts").alias("sent_date"),
        try_subtract(unix_millis("msg_ts"), "commit_ms").alias("lag_ms"),
    )
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    summary = quantiles(lags, ["table_name", "sent_date"], "lag_ms", probabilities)
    return summary.withColumnsRenamed({"size": "messages", "greatest": "max_ms"})


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Estimate the named quantiles of an integer column per group, ignoring nulls.

    The result also includes each group's exact count (``size``) and maximum (``greatest``).
    """
    partials = _group_with_salt(df.filter(isnotnull(value_col)), keys).agg(
        count("*").alias("size"),
        F.max(value_col).alias("greatest"),
        kll_sketch_agg_bigint(value_col, KLL_ITEMS).alias("sketch"),
    )
    merged = kll_merge_agg_bigint("sketch", KLL_ITEMS)
    summary = partials.groupBy(*keys).agg(
        F.sum("size").alias("size"),
        F.max("greatest").alias("greatest"),
        kll_sketch_get_quantile_bigint(merged, lit([*probabilities.values()])).alias(
            "estimates"
        ),
    )
    quantile_columns = {
        name: get("estimates", index) for index, name in enumerate(probabilities)
    }
    return summary.withColumns(quantile_columns).drop("estimates")


def frequent_ids(df: DataFrame, column: str, support: float = 0.005) -> DataFrame:
    """Find all ids with at least a ``support`` share of non-null values, without shuffling ids.

    Counts come from a frequent-items sketch and have an error of at most ``support / 10`` of
    the total, so ids with a share as low as ``0.8 * support`` may also be returned.
    """
    tolerance = support / 10
    top_k = math.ceil(1 / (support - 2 * tolerance))
    # A sketch with m counters has an error of at most 3.5 / m of the total.
    num_counters = math.ceil(3.5 / tolerance)
    partials = _group_with_salt(df.filter(isnotnull(column)), keys=[]).agg(
        expr(f"approx_top_k_accumulate(`{column}`, {num_counters})").alias("sketch"),
        count("*").alias("size"),
    )
    # Group by a constant: without a grouping key, Spark's merge fails on an empty partition.
    merged = partials.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("size").alias("total"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (hot_id, occurrences)",
        "total",
    )
    return candidates.filter(col("occurrences") >= col("total") * (support - tolerance))


def _group_with_salt(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` and a salt so that no single task merges all of a key's sketches."""
    salt = spark_partition_id() % MERGING_TASKS
    return df.withColumn("part", salt).groupBy(*keys, "part")
