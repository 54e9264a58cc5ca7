"""Monthly repeat-sales price index (Bailey, Muth and Nourse, 1963).

Spark pairs consecutive sales and aggregates them into a graph with one edge per pair of
months, which is sufficient for the least-squares fit. The resulting linear system has one
unknown per month, so its size is bounded by the date range. It is solved with the conjugate
gradient method, which only needs weighted sums over each month's neighbours. Spark computes
those sums.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from condolake.functions.utc import month_number, month_start
from condolake.operators.reports import consecutive_sales
from condolake.runtime import materialize

NeighbourSum = Callable[[np.ndarray], np.ndarray]


def aggregate_repeat_sales(transactions_df: DataFrame) -> DataFrame:
    """Count the ``pairs`` of consecutive sales between each ``month`` and ``other`` month.

    ``gain`` is the sum of the log ratios of the amount in ``month`` to the amount in ``other``.
    Each edge is emitted in both directions.
    """
    pairs_df = consecutive_sales(transactions_df).select(
        month_number("data_transacao").alias("later"),
        month_number("previous.data_transacao").alias("earlier"),
        expr("ln(double(valor_transacao) / double(previous.valor_transacao))").alias(
            "gain"
        ),
    )
    return (
        pairs_df.filter("later != earlier")
        .groupBy("later", "earlier")
        .agg(count("*").alias("pairs"), F.sum("gain").alias("total"))
        .selectExpr(
            "stack(2, later, earlier, total, earlier, later, -total) AS (month, other, gain)",
            "pairs",
        )
    )


def repeat_sales_index(transactions_df: DataFrame, base_date: date) -> DataFrame:
    """Compute ``price_index`` for the base month (100) and months connected to it by sale pairs."""
    edges_df = materialize(aggregate_repeat_sales(transactions_df))
    base_month = base_date.year * 12 + base_date.month - 13
    base_month_df = transactions_df.sparkSession.sql(
        f"SELECT {base_month} month, 0L pairs, 0D gain"
    )
    totals = (
        edges_df.unionByName(base_month_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(F.sum("pairs"), F.sum("gain"))
        .toArrow()
        .sort_by("month")
    )
    months, pair_counts, log_returns = (column.to_numpy() for column in totals.columns)
    neighbour_sum = _build_neighbour_sum(edges_df, months)

    reachable = _find_reachable_months(neighbour_sum, months == base_month)
    log_index = _solve_linear_system(
        neighbour_sum, pair_counts, log_returns, free=reachable & (months != base_month)
    )
    index_table = pa.table(
        {"month": months, "pairs": pair_counts, "price_index": 100 * np.exp(log_index)}
    )
    return transactions_df.sparkSession.createDataFrame(
        index_table.filter(reachable)
    ).select(month_start("month").alias("month_start"), "pairs", "price_index")


def _build_neighbour_sum(edges_df: DataFrame, months: np.ndarray) -> NeighbourSum:
    def neighbour_sum(values: np.ndarray) -> np.ndarray:
        values_df = edges_df.sparkSession.createDataFrame(
            pa.table({"other": months, "value": values})
        )
        sums = (
            edges_df.join(broadcast(values_df), "other")
            .groupBy("month")
            .agg(expr("sum(pairs * value)"))
            .toArrow()
        )
        month_keys, totals = (column.to_numpy() for column in sums.columns)
        return np.bincount(
            np.searchsorted(months, month_keys), totals, minlength=len(months)
        )

    return neighbour_sum


def _find_reachable_months(
    neighbour_sum: NeighbourSum, visited: np.ndarray
) -> np.ndarray:
    while True:
        expanded = visited | (neighbour_sum(visited.astype(float)) > 0)
        if np.array_equal(expanded, visited):
            return visited
        visited = expanded


def _solve_linear_system(
    neighbour_sum: NeighbourSum,
    pair_counts: np.ndarray,
    log_returns: np.ndarray,
    free: np.ndarray,
) -> np.ndarray:
    """Solve ``pair_counts * b - neighbour_sum(b) = log_returns`` for the ``free`` months.

    Uses Jacobi-preconditioned conjugate gradients. All other months are fixed at 0.
    """
    preconditioner = free / np.maximum(pair_counts, 1)
    solution = np.zeros(len(pair_counts))
    residual = log_returns * free
    direction = preconditioner * residual
    error = residual @ direction
    tolerance = error * 1e-28
    for _ in range(10 * len(pair_counts) + 100):
        if error <= tolerance:
            return solution
        matvec = (pair_counts * direction - neighbour_sum(direction)) * free
        step_size = error / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        previous_error = error
        error = residual @ (preconditioner * residual)
        direction = preconditioner * residual + direction * error / previous_error
    raise ArithmeticError("the price index did not converge")
