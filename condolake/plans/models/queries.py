"""Train models on earlier records in a dataset and apply them to later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from condolake.functions.utc import date_literal, midnight_timestamp
from condolake.learning import price_index
from condolake.learning.amounts import AmountModel, build_sale_features
from condolake.learning.cancellations import (
    CancellationModel,
    build_cancellation_features,
)
from condolake.learning.forecast import compute_daily_counts, forecast_counts
from condolake.learning.segments import assign_segments, compute_rfm_features
from condolake.model import PROPERTIES, RESIDENTS, TRANSACTIONS
from condolake.plans import EXPORT_DATE
from condolake.runtime import materialize
from condolake.sources.dataset import Dataset


def repeat_sales_index(
    spark: SparkSession, data_dir: str, base_month: date = date(2023, 1, 1)
) -> DataFrame:
    """Compute a monthly repeat-sales price index, normalized to 100 in ``base_month``.

    Comparing sales of the same property controls for changes in the mix of properties sold.
    """
    return price_index.repeat_sales_index(
        Dataset(spark, data_dir).export(TRANSACTIONS), base_month
    )


def learn_transaction_amount(
    spark: SparkSession, data_dir: str, predict_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict sale amounts from ``predict_from`` onward with a model trained on earlier sales.

    Returns one row per sale of a property with a valuation, with actual and predicted amounts.
    """
    dataset = Dataset(spark, data_dir)
    features = build_sale_features(
        dataset.export(TRANSACTIONS), dataset.export(PROPERTIES)
    )
    in_training_period = col("data_transacao") < date_literal(predict_from)
    predictions = AmountModel.fit(features.filter(in_training_period)).predict(
        features.filter(~in_training_period)
    )
    return predictions.select("transacao_id", "valor_transacao", "predicted_amount")


def learn_cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2023, 2, 1),
    score_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Score new transactions by their probability of later deletion from the source database.

    ``train_from`` should be after the connector's initial snapshot, whose rows appear backdated.
    """
    dataset = Dataset(spark, data_dir)
    exports = [dataset.export(table) for table in (TRANSACTIONS, PROPERTIES, RESIDENTS)]
    features = build_cancellation_features(dataset.raw(TRANSACTIONS), *exports)
    features = materialize(
        features.filter(col("first_sent") >= midnight_timestamp(train_from))
    )
    in_scoring_period = col("first_sent") >= midnight_timestamp(score_from)
    predictions = CancellationModel.fit(features.filter(~in_scoring_period)).score(
        features.filter(in_scoring_period)
    )
    return predictions.select("transacao_id", "cancelled", "risk")


def learn_resident_segments(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE, num_segments: int = 5
) -> DataFrame:
    """Segment residents by purchase recency, frequency and monetary value (RFM).

    Returns one row per resident with a purchase before ``as_of``. Segment labels are unordered.
    """
    rfm_features = compute_rfm_features(
        Dataset(spark, data_dir).export(TRANSACTIONS), as_of
    )
    return assign_segments(rfm_features, num_segments)


def forecast_daily_transactions(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 8, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily transaction counts per property type from ``start_date`` onward.

    Each row has the day's ``forecast``, its ``actual`` count and a four-week mean as the
    ``baseline``.
    """
    dataset = Dataset(spark, data_dir)
    daily_counts = compute_daily_counts(
        dataset.export(TRANSACTIONS), dataset.export(PROPERTIES)
    )
    return forecast_counts(daily_counts, start_date, horizon_days)
