"""Tests for the models, using held-out data, a closed-form solution and degenerate input."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from condolake.learning import price_index
from condolake.learning.forecast import forecast_counts
from condolake.learning.segments import RFM_FEATURES, assign_segments
from condolake.plans.models import queries
from tests.awkward import generate_edge_case_tables
from tests.builders import row_multiset, make_dataframe, values, write_dataset
from tests.comparison import assert_matches_sql, sql_rows
from tests.fixtures import data_dir
from tests.test_graph import components_by_search


@pytest.fixture(scope="module")
def large_dir():
    return data_dir("sf0.1")


def test_amount_model_beats_valuation_baseline_on_holdout(spark, large_dir):
    holdout = sql_rows(
        """SELECT transacao_id, valor_transacao::DOUBLE, valor::DOUBLE
           FROM transacoes JOIN imoveis USING (imovel_id)
           WHERE valor_transacao > 0 AND valor > 0 AND data_transacao >= '2024-07-01'""",
        large_dir,
    )
    rows = queries.learn_transaction_amount(spark, large_dir).collect()
    predictions = {row.transacao_id: row.predicted_amount for row in rows}
    assert len(rows) == len(holdout)
    model_error = np.median(
        [abs(math.log(predictions[sale_id] / amount)) for sale_id, amount, _ in holdout]
    )
    baseline_error = np.median(
        [abs(math.log(valuation / amount)) for _, amount, valuation in holdout]
    )
    assert model_error <= 0.8 * baseline_error


def test_amount_model_avoids_target_leakage_and_handles_unseen_categories(
    spark, tmp_path_factory
):
    def predict_amounts(holdout_amount):
        tables = generate_edge_case_tables(seed=1)
        tables["imoveis"] += [
            {"imovel_id": 77, "tipo": "new", "condominio_id": 77, "valor": 5}
        ]
        tables["transacoes"][0].update(imovel_id=77, data_transacao=date(2024, 7, 1))
        for sale in tables["transacoes"]:
            if sale["data_transacao"] >= date(2024, 7, 1):
                sale["valor_transacao"] = holdout_amount
        dataset_dir = write_dataset(tmp_path_factory.mktemp("sales"), tables)
        return {
            row[0]: row[2]
            for row in queries.learn_transaction_amount(spark, dataset_dir).collect()
        }

    predictions = predict_amounts(holdout_amount=1)
    assert predictions == predict_amounts(holdout_amount=1000)
    assert 5 in predictions
    assert all(0 < amount < math.inf for amount in predictions.values())


def test_cancellation_model_meets_auc_threshold(spark, large_dir):
    scored_pdf = queries.learn_cancellation_risk(spark, large_dir).toPandas()
    n_positive = scored_pdf.cancelled.sum()
    n_negative = (~scored_pdf.cancelled).sum()
    u_statistic = (
        scored_pdf.risk.rank()[scored_pdf.cancelled].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.68


def test_cancellation_model_scores_all_new_transactions_on_edge_cases(
    spark, awkward_dir
):
    scored_df = queries.learn_cancellation_risk(spark, awkward_dir)
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk"))
    labels_sql = """
        SELECT transacao_id, transacao_id NOT IN (SELECT transacao_id FROM transacoes) AS cancelled
        FROM raw_transacoes WHERE transacao_id IS NOT NULL
        GROUP BY transacao_id HAVING min(msg_ts) >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"""
    assert_matches_sql(scored_df.drop("risk"), labels_sql, awkward_dir)


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments_df = queries.learn_resident_segments(spark, sample_dir)
    rfm_sql = """
        SELECT morador_id, count(*) AS purchases, avg(valor_transacao)::DOUBLE AS mean_amount,
               (DATE '2024-10-01' - max(data_transacao))::INTEGER AS days_since_last
        FROM transacoes WHERE valor_transacao > 0 AND data_transacao < '2024-10-01' GROUP BY ALL"""
    assert_matches_sql(segments_df.drop("segment"), rfm_sql, sample_dir)
    residents_pdf = segments_df.toPandas()
    log_features = np.log(residents_pdf[list(RFM_FEATURES)])
    standardized = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = standardized - standardized.groupby(residents_pdf.segment).transform(
        "mean"
    )
    assert set(residents_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.55 * (standardized**2).sum().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_features_map_to_same_segment(spark, kinds):
    rfm_df = spark.range(9).selectExpr(
        f"1 + id % {kinds} AS purchases", "0.7D AS mean_amount", "3 AS days_since_last"
    )
    assert len(row_multiset(assign_segments(rfm_df), "purchases", "segment")) == kinds


@pytest.mark.parametrize("dataset", ["large_dir", "awkward_dir"])
def test_forecast_rows_and_accuracy(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    forecast_df = queries.forecast_daily_transactions(spark, dataset_dir)
    counts_sql = """
        SELECT tipo, DATE '2024-08-01' + ahead::INTEGER AS forecast_date,
               count(*) FILTER (day = ahead) AS actual,
               count(*) FILTER (day BETWEEN -28 AND -1) / 28 AS baseline
        FROM (SELECT tipo, data_transacao - DATE '2024-08-01' AS day
              FROM transacoes JOIN imoveis USING (imovel_id)), range(28) AS days(ahead)
        GROUP BY tipo, ahead HAVING min(day) < 0"""
    assert_matches_sql(forecast_df.drop("forecast"), counts_sql, dataset_dir)
    forecast_pdf = forecast_df.toPandas()
    assert forecast_pdf.forecast.between(0, 1e9).all()
    if dataset == "large_dir":
        errors = (
            forecast_pdf[["forecast", "baseline"]]
            .sub(forecast_pdf.actual, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast <= 0.75 * errors.baseline


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    start = date(2024, 8, 1)
    weekly_pattern = [9000, 8000, 7000, 8000, 12000, 4000, 1000]
    history = [
        ("Casa", start + timedelta(day), weekly_pattern[day % 7])
        for day in range(-35, 0)
    ]
    future = [("Casa", start, 10**6), ("Loja", start, 5)]
    schema = "tipo string, data_transacao date, transactions bigint"
    forecast_df = forecast_counts(
        spark.createDataFrame(history + future, schema), start, days=14
    )
    predictions = [
        row.forecast for row in forecast_df.orderBy("forecast_date").collect()
    ]
    assert predictions == pytest.approx(weekly_pattern * 2, rel=1e-3)


def test_forecast_gives_older_observations_lower_nonzero_weight(spark):
    start = date(2024, 8, 1)
    counts = [("old", start - timedelta(300), 100), ("new", start - timedelta(6), 100)]
    schema = "tipo string, data_transacao date, transactions bigint"
    forecast_df = forecast_counts(spark.createDataFrame(counts, schema), start, days=1)
    forecast_by_type = {row.tipo: row.forecast for row in forecast_df.collect()}
    assert 0 < forecast_by_type["old"] < forecast_by_type["new"]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_price_index_matches_direct_least_squares(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    base_month = date(2023, 1, 1)
    pairs = sql_rows(
        """SELECT lag(month) OVER along AS earlier, month, ln(amount / lag(amount) OVER along)
           FROM (SELECT *, date_trunc('month', data_transacao)::DATE AS month,
                        valor_transacao::DOUBLE AS amount FROM transacoes WHERE valor_transacao > 0)
           WINDOW along AS (PARTITION BY imovel_id ORDER BY data_transacao, transacao_id)
           QUALIFY earlier != month""",
        dataset_dir,
    )
    (base_component,) = [
        nodes
        for nodes in components_by_search(p[:2] for p in pairs)
        if base_month in nodes
    ]
    months = sorted(base_component - {base_month})
    design_matrix = [
        [(later == m) - (earlier == m) for m in months] for earlier, later, _ in pairs
    ]
    solution = np.linalg.lstsq(
        np.array(design_matrix, float), [log_return for *_, log_return in pairs]
    )[0]
    expected = {
        base_month: 100,
        **dict(zip(months, 100 * np.exp(solution), strict=True)),
    }

    rows = queries.repeat_sales_index(spark, dataset_dir).collect()
    assert {row.month_start: row.price_index for row in rows} == pytest.approx(
        expected, rel=1e-9
    )
    assert all(
        row.pairs == sum(row.month_start in pair for pair in pairs) for row in rows
    )


def test_price_index_excludes_months_disconnected_from_base_month(spark):
    sales = [(1, 1, 100), (1, 2, 110), (2, 2, 50), (2, 3, 100), (3, 7, 10), (3, 8, 99)]
    rows = [
        {"transacao_id": sale_id, "imovel_id": property_id, "morador_id": 1}
        | {"data_transacao": date(2023, month, 9), "valor_transacao": Decimal(amount)}
        for sale_id, (property_id, month, amount) in enumerate(sales)
    ]
    transactions_df = make_dataframe(spark, "transacoes", rows)
    index_df = price_index.repeat_sales_index(transactions_df, date(2023, 1, 1))
    index_by_month = {
        row.month_start.month: row.price_index for row in index_df.collect()
    }
    assert index_by_month == pytest.approx({1: 100, 2: 110, 3: 220})
