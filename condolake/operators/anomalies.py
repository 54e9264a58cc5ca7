"""Detect anomalies that pass every constraint check: price outliers and duplicate records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from condolake.functions.text import fold_name
from condolake.model import TRANSACTIONS
from condolake.operators.ordered import key_total, running_sum, scan_in_order
from condolake.operators.reports import join_properties
from condolake.operators.skew import skew_aware_join
from condolake.runtime import materialize


def compute_doubled_medians(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's ``size`` and the ``doubled_median`` of an integer column.

    Twice the median is the sum of the two middle values, an exact integer. Unlike Spark's
    ``median``, this never collects a group's values in a single task.
    """
    counts_df = df.groupBy(*keys, value_column).agg(count("*").alias("copies"))
    frequency = col("copies")
    ranked_df = scan_in_order(
        counts_df,
        keys,
        [value_column],
        upto=running_sum(frequency),
        size=key_total(frequency),
    )
    middle_df = ranked_df.filter(
        "upto >= (size + 1) div 2 AND upto - copies <= size div 2"
    )
    return middle_df.groupBy(*keys).agg(
        F.max("size").alias("size"),
        (F.min(value_column) + F.max(value_column)).alias("doubled_median"),
    )


def find_price_outliers(
    transactions_df: DataFrame,
    properties_df: DataFrame,
    mad_threshold: int = 6,
    min_sales: int = 10,
) -> DataFrame:
    """Find sales more than ``mad_threshold`` median absolute deviations (MAD) from the median.

    Sales are grouped by condominium and property type. Groups with fewer than ``min_sales``
    sales or a MAD of zero are skipped. Amounts are computed in half and quarter cents, so
    rounding cannot affect borderline cases.
    """
    group_keys = ["condominio_id", "tipo"]
    sales_df = materialize(
        join_properties(
            transactions_df.filter("valor_transacao > 0"), properties_df, *group_keys
        ).selectExpr(
            "transacao_id",
            *group_keys,
            "valor_transacao",
            "bigint(valor_transacao * 100) AS cents",
        )
    )
    medians_df = materialize(
        compute_doubled_medians(sales_df, group_keys, "cents")
        .filter(col("size") >= min_sales)
        .selectExpr(*group_keys, "doubled_median AS median_halves")
    )
    distances_df = skew_aware_join(
        sales_df, medians_df, group_keys, spread_by=["transacao_id"]
    ).withColumn("distance_halves", expr("abs(2 * cents - median_halves)"))
    mad_df = materialize(
        compute_doubled_medians(
            distances_df, [*group_keys, "median_halves"], "distance_halves"
        )
        .selectExpr(
            *group_keys, "median_halves", "doubled_median AS deviation_quarters"
        )
        .filter("deviation_quarters > 0")
    )
    distance_quarters = expr("2 * abs(2 * cents - median_halves)")
    return (
        skew_aware_join(sales_df, mad_df, group_keys, spread_by=["transacao_id"])
        .filter(distance_quarters > col("deviation_quarters") * mad_threshold)
        .selectExpr(
            "transacao_id",
            *group_keys,
            "valor_transacao",
            "median_halves / 200 AS median_amount",
            "deviation_quarters / 400 AS median_deviation",
        )
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return all rows with duplicate ``keys``, adding their group's ``first_id`` and ``size``."""
    duplicate_groups_df = (
        df.groupBy(*keys)
        .agg(F.min(id_column).alias("first_id"), count("*").alias("size"))
        .filter("size > 1")
    )
    # Materialize the few duplicate groups so Spark knows their size and can usually broadcast them.
    return skew_aware_join(
        df, materialize(duplicate_groups_df), keys, spread_by=[id_column]
    )


def find_duplicate_transactions(transactions_df: DataFrame) -> DataFrame:
    """Find transactions that match one with a lower id on every non-key column."""
    duplicates_df = find_duplicate_rows(
        transactions_df, TRANSACTIONS.value_columns, "transacao_id"
    )
    return duplicates_df.filter("transacao_id != first_id").selectExpr(
        *TRANSACTIONS.columns, "first_id AS original_id", "size AS entries"
    )


def find_duplicate_registrations(residents_df: DataFrame) -> DataFrame:
    """Find residents of a condominium whose names match, ignoring case, accents and spacing."""
    normalized_df = materialize(
        residents_df.select(
            "morador_id",
            "condominio_id",
            "nome",
            fold_name(col("nome")).alias("folded"),
        )
    )
    duplicates_df = find_duplicate_rows(
        normalized_df.filter("folded != ''"), ["condominio_id", "folded"], "morador_id"
    )
    return duplicates_df.selectExpr(
        "morador_id",
        "condominio_id",
        "nome",
        "first_id AS first_morador_id",
        "size AS registrations",
    )
