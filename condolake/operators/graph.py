"""Connected components and PageRank implemented with iterative joins and aggregations.

Both algorithms checkpoint intermediate state to shared storage. This keeps query plans small
and limits recomputation after an executor failure to the steps since the last checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr

from condolake.operators.frames import union_all
from condolake.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    skew_aware_join,
    salted_join,
)
from condolake.runtime import materialize

# Maximum number of Arrow batches a task holds in memory (two million edges by default).
_BATCHES_PER_CHUNK = 200
_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame, edges_per_task: int = 100_000) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the undirected edge list ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to a
    connected representative with a low hash, and edges are relabeled to link the representatives.
    Each iteration removes a constant fraction of the nodes, so even long chains converge in a
    logarithmic number of iterations over a shrinking edge set. Labels are ids of member nodes.

    Args:
        edges_per_task: Minimum number of edges per task. The partition count shrinks with the
            graph, because edges spread over too many partitions contract little per iteration.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while (num_edges := edges.count()) or not mappings:
        num_partitions = max(1, num_edges // edges_per_task)
        representatives = _representatives(
            edges.coalesce(num_partitions), seed=len(mappings)
        )
        mappings.append(materialize(representatives.coalesce(num_partitions)))
        edges = materialize(
            _relabel_edges(edges, mappings[-1]).coalesce(num_partitions)
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        lookup = labels.toDF("representative", "final")
        joined = skew_aware_join(
            mapping, lookup, ["representative"], "left", spread_by=["node"]
        )
        labels = materialize(
            joined.select(
                "node", coalesce("final", "representative").alias("representative")
            )
        )
    return labels.toDF("node", "component")


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any single chunk of edges."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, *hashes = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            _, first_idx, ranks = np.unique(
                np.hstack(hashes), return_index=True, return_inverse=True
            )
            nodes = np.hstack([a, b])[first_idx]
            endpoints = ranks.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"node": nodes, "candidate": nodes[parent]})

    # For a fixed seed, this hash is collision-free on 64-bit ids.
    return (
        edges.selectExpr("a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)")
        .mapInArrow(find_chunk_roots, "node bigint, candidate bigint")
        .groupBy("node")
        .agg(
            expr(f"min_by(candidate, xxhash64({seed}, candidate))").alias(
                "representative"
            )
        )
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        lookup = mapping.toDF(endpoint, f"new_{endpoint}")
        relabeled = skew_aware_join(
            relabeled, lookup, [endpoint], spread_by=[other], sample_from=edges
        )
    return (
        relabeled.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``inbound`` and ``outbound`` weight of each ``node``.

    Dangling nodes (those with no outbound edges) distribute their score evenly across all nodes.
    Their total score is tracked in one extra row, the *pool*, which is updated like any other
    node. Each iteration is therefore a single join and aggregation, with no need to collect the
    total to the driver.

    Args:
        edges: One row per ``source`` and ``target`` pair, with a ``weight``. Both endpoints must
            be in ``nodes``.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, inbound, outbound)"
    )
    degrees = materialize(
        endpoints.unionByName(
            nodes.selectExpr("node", "0L AS inbound", "0L AS outbound")
        )
        .groupBy("node")
        .agg(F.sum("inbound").alias("inbound"), F.sum("outbound").alias("outbound"))
    )
    uniform_prob = 1 / max(degrees.count(), 1)
    transitions = materialize(_transfers(edges, degrees, damping, uniform_prob))

    join_keys = ["node", "is_pool"]
    initial_rows = _add_dangling_pool_rows(degrees.withColumnRenamed("node", "target"))
    scores = initial_rows.groupBy("target", "to_pool").agg(count("*") * uniform_prob)
    # Scores have one row per node plus the pool row, so use degrees as an upper size estimate.
    can_broadcast = fits_broadcast(degrees)
    hot_keys = [] if can_broadcast else find_hot_keys(transitions, join_keys)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        prev_scores = scores.toDF(*join_keys, "score")
        prev_scores = broadcast(prev_scores) if can_broadcast else prev_scores
        scores = (
            salted_join(
                transitions,
                prev_scores,
                join_keys,
                "inner",
                hot_keys,
                spread_by=["target"],
            )
            .groupBy("target", "to_pool")
            .agg(expr("sum(score * factor + constant)").alias("score"))
        )
    final_scores = (
        scores.toDF(*join_keys, "score").filter("NOT is_pool").drop("is_pool")
    )
    return degrees.join(final_scores, "node")


def _transfers(
    edges: DataFrame, degrees: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition table for one PageRank iteration.

    Each row contributes ``factor`` times its source's score, plus ``constant``, to its target.
    """
    sources = degrees.selectExpr("node AS source", "outbound AS total")
    targets = degrees.selectExpr("node AS target", "outbound")
    edges_with_totals = skew_aware_join(
        edges, sources, ["source"], spread_by=["target"]
    )
    enriched_edges = skew_aware_join(
        edges_with_totals, targets, ["target"], spread_by=["source"], sample_from=edges
    )
    transitions = union_all(
        [
            enriched_edges.selectExpr(
                *targets.columns,
                "source AS node",
                "false AS is_pool",
                f"{damping}D * weight / total AS factor",
                "0D AS constant",
            ),
            targets.selectExpr(
                *targets.columns,
                "0L AS node",
                "true AS is_pool",
                f"{damping * uniform_prob}D AS factor",
                f"{(1 - damping) * uniform_prob}D AS constant",
            ),
        ]
    )
    return _add_dangling_pool_rows(transitions)


def _add_dangling_pool_rows(df: DataFrame) -> DataFrame:
    """For each row whose ``target`` has no ``outbound`` weight, add a copy targeting the pool."""
    return (
        df.withColumn("to_pool", expr("explode(array(false, true))"))
        .filter("NOT to_pool OR outbound = 0")
        .withColumn("target", expr("IF(to_pool, 0, target)"))
        .drop("outbound")
    )
