"""Tests that compare each catalog query with its reference SQL."""

import pytest

from condolake.plans.catalog import all_queries, equivalent_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]


def assert_query_matches_sql(spark, name, folder):
    assert_matches_sql(
        QUERIES[name](spark, folder), equivalent_sql(QUERIES[name]), folder
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, large_data_plans, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        expects_base_month_row = name == "repeat_sales_index"
        assert len(QUERIES[name](spark, empty_dir).collect()) == int(
            expects_base_month_row
        )
