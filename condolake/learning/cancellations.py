"""Predict from a transaction's first version whether it will be cancelled (deleted at source)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, exp, lit

from condolake.functions.utc import utc_date
from condolake.model import TRANSACTIONS
from condolake.operators.normalize import normalize
from condolake.operators.skew import skew_aware_join
from condolake.operators.versions import ARRIVAL_ORDER, drop_null_ids, least_per_key

# Each feature is bounded so that outlier dates and amounts cannot dominate the fit.
FEATURES = {
    "backdating": "ln(1 + least(greatest(days_late, 0), 60))",
    "over_a_week_late": "days_late > 7",
    "dated_ahead": "days_late < 0",
    "away_from_home": "home_id != condominio_id",
    "price_gap": "least(abs(coalesce(ln(try_divide(double(valor_transacao), valuation)), 0)), 1)",
    "not_a_sale": "valor_transacao <= 0",
    "value_missing": "data_transacao IS NULL OR valor_transacao IS NULL",
    "parent_missing": "home_id IS NULL OR condominio_id IS NULL",
}


def build_cancellation_features(
    raw_transactions_df: DataFrame,
    export_df: DataFrame,
    properties_df: DataFrame,
    residents_df: DataFrame,
) -> DataFrame:
    """Return each transaction's ``first_sent``, first-version features and ``cancelled`` label.

    Args:
        export_df: An export of the transactions table. Ids missing from it are labelled cancelled.
    """
    versions_df = drop_null_ids(raw_transactions_df, TRANSACTIONS)
    df = normalize(least_per_key(versions_df, ["transacao_id"], ARRIVAL_ORDER)).join(
        export_df.selectExpr("transacao_id", "true AS survived"), "transacao_id", "left"
    )
    dimensions = {
        "imovel_id": properties_df.selectExpr(
            "imovel_id", "condominio_id", "double(valor) valuation"
        ),
        "morador_id": residents_df.selectExpr("morador_id", "condominio_id AS home_id"),
    }
    for join_key, dimension_df in dimensions.items():
        df = skew_aware_join(
            df,
            dimension_df,
            [join_key],
            "left",
            spread_by=["transacao_id"],
            sample_from=raw_transactions_df,
        )
    days_late = datediff(utc_date("msg_ts"), "data_transacao")
    return df.withColumn("days_late", days_late).selectExpr(
        "transacao_id",
        "msg_ts AS first_sent",
        "survived IS NULL AS cancelled",
        *[f"coalesce(double({expr}), 0) AS {name}" for name, expr in FEATURES.items()],
    )


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression over :data:`FEATURES`."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> CancellationModel:
        """Fit the model on the output of :func:`build_cancellation_features`.

        Falls back to an intercept-only model if either class is missing.
        """
        positive_count, negative_count = features_df.selectExpr(
            "count_if(cancelled)", "count_if(NOT cancelled)"
        ).first()
        if not positive_count or not negative_count:
            return cls(math.log((positive_count + 1) / (negative_count + 1)), {})
        training_df = features_df.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("cancelled").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(training_df)
        weights = dict(
            zip(FEATURES, map(float, model.coefficients.toArray()), strict=True)
        )
        return cls(model.intercept, weights)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``risk`` column with each transaction's cancellation probability."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        log_odds = sum(terms, lit(self.intercept))
        return features_df.withColumn("risk", 1 / (1 + exp(-log_odds)))
