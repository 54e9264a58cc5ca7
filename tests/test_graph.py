"""Tests for connected components and PageRank against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from condolake.operators.graph import connected_components, page_rank
from condolake.plans.reports.queries import condominium_flow_rank, trading_groups
from tests.builders import row_multiset
from tests.comparison import sql_rows
from tests.fixtures import session_settings


def components_by_search(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(neighbours), set()
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.add(frozenset(component))
    return components


def assert_ranks(ranks_df, nodes, edges, iterations=20):
    in_degree = Counter(b for _, b in edges)
    out_degree = Counter(a for a, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degree[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    rows = ranks_df.collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        (n, in_degree[n], out_degree[n]) for n in nodes
    )
    assert {row[0]: row.score for row in rows} == pytest.approx(scores, rel=1e-11)


def test_connected_components_with_long_chains_and_hub_across_partitions(
    spark, large_data_plans
):
    ids = Random(0).sample(range(-(2**60), 2**60), 600)
    hub_edges = [(ids[400], spoke) for spoke in ids[401:598]]
    edges = [
        *pairwise(ids[:300]),
        *pairwise(ids[300:400]),
        *hub_edges,
        *hub_edges,
        (ids[599], ids[599]),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(
            8, "a", "b"
        )
        labels = connected_components(edges_df, edges_per_task=1).collect()
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert len(labels) == 599
    assert set(map(frozenset, members.values())) == components_by_search(edges)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_trading_groups(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    edges = sql_rows("SELECT morador_id, imovel_id FROM transacoes", data_dir)
    expected = []
    for group in components_by_search(
        (("resident", r), ("property", p)) for r, p in edges
    ):
        residents = [node_id for kind, node_id in group if kind == "resident"]
        group_stats = (min(residents), len(residents), len(group) - len(residents))
        expected += [(resident, *group_stats) for resident in residents]
    assert row_multiset(trading_groups(spark, data_dir)) == row_multiset(expected)


def test_page_rank_with_source_skew_and_dangling_and_isolated_nodes(
    spark, large_data_plans
):
    rng = Random(0)
    edges = [(0, target) for target in range(1, 40)]
    edges += [(rng.randrange(20), rng.randrange(40)) for _ in range(80)]
    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]
    ranks_df = page_rank(
        spark.range(45).toDF("node"),
        spark.createDataFrame(
            weighted_edges, "source bigint, target bigint, weight bigint"
        ),
        iterations=6,
    )
    assert_ranks(ranks_df, range(45), edges, iterations=6)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_flow_rank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    nodes = {
        node for (node,) in sql_rows("SELECT condominio_id FROM condominios", data_dir)
    }
    purchases = sql_rows(
        """SELECT r.condominio_id AS home, p.condominio_id FROM transacoes
           JOIN moradores r USING (morador_id) JOIN imoveis p USING (imovel_id)""",
        data_dir,
    )
    edges = [(a, b) for a, b in purchases if a != b and {a, b} <= nodes]
    assert_ranks(condominium_flow_rank(spark, data_dir), nodes, edges)
