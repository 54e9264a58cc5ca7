"""Tests that compare sketch estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from condolake.operators.sketches import frequent_ids, quantiles
from condolake.plans.feeds.queries import approx_capture_lag, approx_hot_keys
from condolake.plans.reports.queries import (
    approx_active_residents,
    approx_amount_quantiles,
)
from tests.builders import row_multiset
from tests.comparison import sql_rows
from tests.fixtures import data_dir, session_settings


@pytest.fixture(params=["large", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "large" else awkward_dir


def assert_quantiles(sorted_values, estimates):
    size = len(sorted_values)
    for probability, estimate in estimates.items():
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank, "an estimate is one of the group's values"
        assert lower_rank <= (probability + 0.005) * size + 1
        assert upper_rank >= (probability - 0.005) * size - 1


def test_distinct_buyer_counts(spark, folder):
    exact_rows = sql_rows(
        """SELECT condominio_id, date_trunc('month', data_transacao)::DATE AS month, count(*),
                  count(DISTINCT morador_id)
           FROM transacoes JOIN imoveis USING (imovel_id) GROUP BY CUBE (condominio_id, month)""",
        folder,
    )
    rows = approx_active_residents(spark, folder).collect()
    estimates = {row[:3]: row.buyers for row in rows}
    assert len(rows) == len(exact_rows)
    errors = [(abs(estimates[row[:3]] - row[3]), row[3]) for row in exact_rows]
    assert all(error <= max(0.15 * buyers, 3) for error, buyers in errors)
    assert sum(
        error <= max(0.05 * buyers, 1) for error, buyers in errors
    ) >= 0.99 * len(errors)


def test_amount_quantiles(spark, folder):
    groups = sql_rows(
        """SELECT tipo, year(data_transacao), list_sort(list(valor_transacao))
           FROM transacoes JOIN imoveis USING (imovel_id) GROUP BY ALL""",
        folder,
    )
    estimates = {
        row[:2]: row for row in approx_amount_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(groups)
    for property_type, year, amounts in groups:
        row = estimates[property_type, year]
        assert row.transactions == len(amounts)
        assert_quantiles(
            amounts, {0.1: row.p10, 0.5: row.p50, 0.9: row.p90, 0.99: row.p99}
        )


def test_capture_lag(spark, folder):
    groups = sql_rows(
        """SELECT table_name, timezone('UTC', msg_ts)::DATE,
                  list_sort(list(epoch_ms(msg_ts) - commit_ms))
           FROM {{change_messages}} WHERE op != 'r' GROUP BY ALL""",
        folder,
    )
    estimates = {row[:2]: row for row in approx_capture_lag(spark, folder).collect()}
    assert len(estimates) == len(groups)
    for table, day, lags in groups:
        row = estimates[table, day]
        assert (row.messages, row.max_ms) == (len(lags), lags[-1])
        assert_quantiles(lags, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms})


def test_hot_keys(spark, folder):
    exact_counts = sql_rows(
        """SELECT id_list, id, count(*), sum(count(*)) OVER (PARTITION BY id_list)::BIGINT
           FROM (SELECT 'transaction_property' AS id_list, imovel_id AS id FROM raw_transacoes
                 UNION ALL SELECT 'transaction_resident', morador_id FROM raw_transacoes
                 UNION ALL SELECT 'changed_property', row_id FROM {{change_messages}}
                           WHERE table_name = 'imoveis')
           WHERE id IS NOT NULL GROUP BY id_list, id""",
        folder,
    )
    hot_keys = {row[:2]: row for row in approx_hot_keys(spark, folder).collect()}
    for id_list, key, count, total in exact_counts:
        row = hot_keys.pop((id_list, key), None)
        if row is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.004 * total
            assert row.total == total
            assert abs(row.occurrences - count) <= 0.001 * total
    assert not hot_keys


def test_finds_id_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS id"
    )
    (hot_key,) = frequent_ids(
        spark.range(0, 400_000, 1, 16).selectExpr(id_expr), "id"
    ).collect()
    assert (hot_key.hot_id, hot_key.total) == (-1, 400_000)
    assert hot_key.occurrences == pytest.approx(2000, abs=400)


def test_sketch_merge_handles_empty_partitions(spark):
    ids_df = spark.range(0, 2, 1, 6)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert row_multiset(frequent_ids(ids_df, "id")) == row_multiset(
            [(0, 1, 2), (1, 1, 2)]
        )
        medians_df = quantiles(ids_df, ["id"], "id", {"median": 0.5})
        assert row_multiset(medians_df, "id", "median") == row_multiset(
            [(0, 0), (1, 1)]
        )
