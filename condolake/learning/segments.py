"""Segment residents by the recency, frequency and monetary value (RFM) of their purchases."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, expr, lit, ln

from condolake.functions.utc import date_literal
from condolake.runtime import materialize

RFM_FEATURES = ("purchases", "mean_amount", "days_since_last")
# A log feature with a smaller standard deviation is constant up to floating-point error.
_MIN_STDDEV = 1e-12


def compute_rfm_features(transactions_df: DataFrame, as_of: date) -> DataFrame:
    """Compute :data:`RFM_FEATURES` per resident with a sale before ``as_of``. All are positive."""
    cutoff = date_literal(as_of)
    return (
        transactions_df.filter(
            (col("valor_transacao") > 0) & (col("data_transacao") < cutoff)
        )
        .groupBy("morador_id")
        .agg(
            count("*").alias("purchases"),
            expr("double(sum(valor_transacao)) / count(*)").alias("mean_amount"),
            datediff(cutoff, F.max("data_transacao")).alias("days_since_last"),
        )
    )


def assign_segments(rfm_df: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add each resident's ``segment`` using k-means on the standardised log RFM features."""
    rfm_df = materialize(rfm_df)
    log_stats = rfm_df.agg(
        *[
            expr(f"struct(avg(ln({name})), stddev_pop(ln({name})))")
            for name in RFM_FEATURES
        ]
    ).first()
    scaled_features = [
        (ln(name) - mean) / stddev
        for name, (mean, stddev) in zip(RFM_FEATURES, log_stats, strict=True)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=n_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
