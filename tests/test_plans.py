"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from condolake.operators import ordered
from condolake.plans.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "mart_daily_by_property_type",
        "decode_envelopes",
        "check_constraints",
        "transactions_with_property_as_of",
        "daily_property_stock",
        "resident_statements",
        "audit_offset_gaps",
    ],
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    plan_of, large_data_plans, name
):
    assert not re.search("Python|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["unwrap_envelopes", "net_changes_in_period", "column_change_trail"]
)
def test_envelopes_are_scanned_once_and_not_reparsed_in_filters(
    plan_of, monkeypatch, name
):
    # Skip materializing the ordered scan's input so the plan includes the source file scan.
    monkeypatch.setattr(ordered, "materialize", lambda df: df)
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert re.search(r"PushedFilters: .*In\(topic", plan)
    assert not re.search("Condition : .*from_json", plan)


def test_mart_scans_prune_unused_columns(plan_of):
    assert set(
        re.findall("ReadSchema: (.*)", plan_of("mart_transactions_per_condominium"))
    ) == {
        "struct<transacao_id:bigint,imovel_id:bigint>",
        "struct<imovel_id:bigint,condominio_id:bigint>",
    }


def test_mart_inputs_are_aggregated_before_join(plan_of, large_data_plans):
    plan_tree = plan_of("mart_daily_by_property_type").split("\n\n")[0]
    assert "Broadcast" not in plan_tree
    assert plan_tree.split("SortMergeJoin")[1].count("HashAggregate") == 4


def test_daily_mart_scans_transactions_once(plan_of, large_data_plans):
    scans = re.findall("ReadSchema: (.*)", plan_of("mart_daily_by_property_type"))
    assert sum("transacao_id" in scan for scan in scans) == 1


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of("top_residents_per_condominium")
    )
