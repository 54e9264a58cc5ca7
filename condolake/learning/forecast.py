"""Forecast daily transaction counts per property type for the coming weeks.

A forecast is the type's recent daily level times a weekday factor. Weekly seasonality is
nearly the same for all types, so each type's factors are shrunk towards the pooled factors.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    get,
    lit,
    sequence,
)

from condolake.functions.utc import date_literal
from condolake.operators.reports import join_properties
from condolake.runtime import materialize

BASELINE_DAYS = 28
# Weekly exponential decay factors for the level and for the seasonality, which changes more
# slowly. Decay is applied per whole week so that all weekdays are weighted equally.
LEVEL_DECAY, RHYTHM_DECAY = 0.8, 0.96
# Transaction count at which a type's own seasonality and the pooled one have equal weight.
PRIOR_TRANSACTIONS = 2000


def compute_daily_counts(
    transactions_df: DataFrame, properties_df: DataFrame
) -> DataFrame:
    """Count transactions per ``tipo`` and ``data_transacao``."""
    joined_df = join_properties(transactions_df, properties_df, "tipo")
    return joined_df.groupBy("tipo", "data_transacao").agg(
        F.count("*").alias("transactions")
    )


def forecast_counts(
    counts_df: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` for each property type seen before that date.

    ``forecast`` uses only the :func:`compute_daily_counts` rows before ``start_date``. For
    comparison, ``baseline`` is the type's daily mean over the preceding four weeks and
    ``actual`` is the count observed so far for the forecast date.
    """
    days_from_start = datediff("data_transacao", date_literal(start_date))
    counts_df = materialize(counts_df.withColumn("day", days_from_start))
    weeks_back = expr("(-day - 1) div 7")
    history_df = counts_df.filter("day < 0").withColumn(
        "recent", col("transactions") * F.pow(lit(RHYTHM_DECAY), weeks_back)
    )
    weekday_counts = array(
        *[expr(f"sum(IF(pmod(day, 7) = {weekday}, recent, 0))") for weekday in range(7)]
    )
    pooled_counts, first_day = history_df.agg(weekday_counts, F.min("day")).first()
    pooled_counts = [(count or 0) + 1 for count in pooled_counts]
    pooled_shares = array(*[lit(count / sum(pooled_counts)) for count in pooled_counts])

    # Treat weeks before the first observation as missing data rather than zero counts.
    full_weeks, extra_days = divmod(-(first_day or -1), 7)
    total_weight = (
        7 * (1 - LEVEL_DECAY**full_weeks) / (1 - LEVEL_DECAY)
        + extra_days * LEVEL_DECAY**full_weeks
    )
    weight = F.pow(lit(LEVEL_DECAY), weeks_back)
    baseline_total = expr(f"sum(IF(day >= {-BASELINE_DAYS}, transactions, 0))")
    type_stats_df = history_df.groupBy("tipo").agg(
        (baseline_total / BASELINE_DAYS).alias("baseline"),
        (F.sum(col("transactions") * weight) / total_weight).alias("level"),
        F.sum("recent").alias("recent"),
        weekday_counts.alias("by_weekday"),
    )

    weekday = expr("pmod(day, 7)")
    share = (
        get("by_weekday", weekday) + get(pooled_shares, weekday) * PRIOR_TRANSACTIONS
    ) / (col("recent") + PRIOR_TRANSACTIONS)
    return (
        type_stats_df.withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .join(counts_df, ["tipo", "day"], "left")
        .select(
            "tipo",
            date_add(date_literal(start_date), "day").alias("forecast_date"),
            coalesce("transactions", lit(0)).alias("actual"),
            "baseline",
            (col("level") * 7 * share).alias("forecast"),
        )
    )
