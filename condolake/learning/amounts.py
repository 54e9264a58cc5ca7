"""Predict a property's sale amount from its valuation, type and condominium.

The log ratio of amount to valuation is modelled as the sum of a monthly price level, a type
effect and a condominium effect. Each is fitted in turn as the median of the residuals from
the others (Tukey's median polish), which is robust to extreme outliers. The effects are kept
in DataFrames because the number of condominiums grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, exp, expr, lit

from condolake.functions.utc import month_number
from condolake.operators.reports import join_properties
from condolake.operators.skew import skew_aware_join
from condolake.runtime import materialize

# An effect estimated from n sales is shrunk towards zero by a factor of n / (n + PRIOR_SALES).
PRIOR_SALES = 2
# Number of most recent months with sales used to estimate the price level for predictions.
RECENT_MONTHS = 3


def build_sale_features(
    transactions_df: DataFrame, properties_df: DataFrame
) -> DataFrame:
    """Return sales of properties with a positive valuation, joined with the model's features."""
    sales_df = transactions_df.filter("valor_transacao > 0")
    return join_properties(
        sales_df, properties_df.filter("valor > 0"), "valor", "tipo", "condominio_id"
    )


@dataclass(frozen=True)
class AmountModel:
    """Sale amount model with the current price ``level`` and an ``effect`` table per factor."""

    level: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, sales_df: DataFrame) -> AmountModel:
        """Fit the model on the output of :func:`build_sale_features`. The fit is deterministic."""
        training_df = materialize(
            sales_df.select(
                "transacao_id",
                "tipo",
                "condominio_id",
                month_number("data_transacao").alias("month"),
                expr("ln(double(valor_transacao) / double(valor))").alias("log_ratio"),
            )
        )
        effects: dict[str, DataFrame] = {}
        for factor in ("month", "tipo", "condominio_id"):
            effects[factor] = materialize(
                _compute_residual_medians(training_df, effects, factor).selectExpr(
                    factor, f"median * sales / (sales + {PRIOR_SALES}) AS effect"
                )
            )
        del effects["month"]
        levels_df = _compute_residual_medians(training_df, effects, "month")
        recent_months = levels_df.orderBy(desc("month")).take(RECENT_MONTHS)
        recent_sale_count = sum(month.sales for month in recent_months)
        level = sum(
            month.median * month.sales / recent_sale_count for month in recent_months
        )
        return cls(float(level), effects)

    def predict(self, sales_df: DataFrame) -> DataFrame:
        """Add ``predicted_amount``. Types and condominiums unseen in training get a zero effect."""
        prediction = col("valor").cast("double") * exp(col("explained") + self.level)
        explained_df = _with_effects(sales_df, self.effects)
        return explained_df.select(
            *sales_df.columns, prediction.alias("predicted_amount")
        )


def _with_effects(sales_df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Add an ``explained`` column with the sum of each sale's effects."""
    df = sales_df.withColumn("explained", lit(0.0))
    for factor, effect_df in effects.items():
        df = (
            skew_aware_join(
                df,
                effect_df,
                [factor],
                "left",
                spread_by=["transacao_id"],
                sample_from=sales_df,
            )
            .withColumn("explained", expr("explained + coalesce(effect, 0)"))
            .drop("effect")
        )
    return df


def _compute_residual_medians(
    sales_df: DataFrame, effects: dict[str, DataFrame], factor: str
) -> DataFrame:
    # Spark's median keeps a count per distinct value. Rounding the log residuals to three
    # decimal places bounds that histogram regardless of group size.
    median = expr("median(rint((log_ratio - explained) * 1000)) / 1000")
    grouped = _with_effects(sales_df, effects).groupBy(factor)
    return grouped.agg(median.alias("median"), count("*").alias("sales"))
