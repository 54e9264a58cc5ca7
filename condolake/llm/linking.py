"""Find the connected members of each group without materializing all pairs.

A group too large for one task is hash-partitioned into blocks, and its pivot is replicated to
every block. Members connected to the pivot within their block are transitively connected to each
other, so a large group of duplicates takes one linear pass. Only the remaining (*loose*) members
are compared with every block. Group size is not capped, and each task emits at most one edge per
member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from condolake.llm.workers import Batches, map_batches
from condolake.runtime import materialize

# Maps (payloads, n) to a boolean matrix of matches between the first n payloads and all payloads.
Relation = Callable[[Sequence[bytes], int], np.ndarray]

_BLOCK_COLUMNS = ("group", "block", "blocks", "pivot", "doc_id", "load", "payload")
_TILE_COLUMNS = ("group", "block", "loose_block", "is_target", "doc_id", "payload")
_ROOTS_SCHEMA = (
    "group bigint, block bigint, blocks bigint, pivot bigint, doc_id bigint, load double, "
    "payload binary, root bigint"
)
_ROWS_PER_BATCH = 256


def build_spanning_edges(
    members: DataFrame, related: Relation, is_pivot: Column
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of ``related`` in each group.

    Args:
        members: Rows with ``group``, ``doc_id``, a binary ``payload`` and ``load`` (the fraction
            of a block the member occupies). Each row also carries its group's ``blocks`` (total
            load rounded up) and ``pivot`` (the id of any member, ideally a central one).
        is_pivot: True only for the pivot row, even if other rows share its id.
    """
    block_ids = when(is_pivot, _all_buckets("blocks")).otherwise(
        array(_hash_bucket("blocks"))
    )
    blocked_df = members.withColumn("block", explode(block_ids)).select(*_BLOCK_COLUMNS)
    roots = materialize(
        map_batches(
            _repartition_and_sort(blocked_df, ["group", "block"]),
            partial(_link_blocks, related=related),
            _ROOTS_SCHEMA,
        )
    )
    intra_block_edges = roots.filter("doc_id != root").selectExpr(
        "doc_id AS a", "root AS b"
    )
    tiles = _build_tiles(roots.filter("blocks > 1"))
    cross_block_edges = map_batches(
        _repartition_and_sort(tiles, ["group", "block", "loose_block"], "is_target"),
        partial(_link_tiles, related=related),
        "a bigint, b bigint",
    )
    return intra_block_edges.union(cross_block_edges)


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("doc_id", "payload"), col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(n_buckets_col) - 1)


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order_cols)


def _build_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of loose members with every target block in the same group."""
    is_loose = col("root") != col("pivot")
    loose_block_counts = (
        members.filter(is_loose)
        .groupBy("group", "blocks")
        .agg(ceil(F.sum("load")).alias("loose_blocks"))
        .select("group", "loose_blocks", explode(_all_buckets("blocks")).alias("block"))
    )
    unresolved_df = members.join(materialize(loose_block_counts), ["group", "block"])
    target_df = unresolved_df.withColumn(
        "loose_block", explode(_all_buckets("loose_blocks"))
    )
    loose_df = (
        unresolved_df.filter(is_loose)
        .withColumn("loose_block", _hash_bucket("loose_blocks"))
        .withColumn("block", explode(_all_buckets("blocks")))
    )
    tiles = target_df.withColumn("is_target", lit(True)).unionByName(
        loose_df.withColumn("is_target", lit(False))
    )
    return tiles.select(*_TILE_COLUMNS)


def _link_blocks(batches: Batches, related: Relation) -> Batches:
    """Label members with their component's ``root`` per block, using the pivot if reachable."""

    def assign_roots(block: list[tuple]) -> Iterator[tuple]:
        _, _, (n_blocks, *_), (pivot, *_), ids, _, payloads = zip(*block, strict=True)
        labels = _connected_components(related(payloads, len(ids)))
        pivot_labels = {
            label for label, doc_id in zip(labels, ids, strict=True) if doc_id == pivot
        }
        for (*fields, payload), doc_id, label in zip(block, ids, labels, strict=True):
            root = pivot if label in pivot_labels else ids[label]
            if n_blocks > 1:
                yield *fields, payload, root
            elif root != doc_id:
                yield *fields, b"", root

    rows = chain.from_iterable(
        map(assign_roots, _group_consecutive_rows(batches, key_columns=2))
    )
    return _rows_to_batches(rows, [*_BLOCK_COLUMNS, "root"])


def _link_tiles(batches: Batches, related: Relation) -> Batches:
    def find_edges(tile: list[tuple]) -> set[tuple[int, int]]:
        *_, is_target, ids, payloads = zip(*tile, strict=True)
        labels = _connected_components(related(payloads, is_target.count(False)))
        return {
            (a, ids[label])
            for a, label in zip(ids, labels, strict=True)
            if a != ids[label]
        }

    return _rows_to_batches(
        chain.from_iterable(
            map(find_edges, _group_consecutive_rows(batches, key_columns=3))
        ),
        ["a", "b"],
    )


def _connected_components(related: np.ndarray) -> list[int]:
    """Label each column of a relation matrix with the lowest column index in its component."""
    n_rows, n_nodes = related.shape
    adjacency = np.zeros((n_nodes, n_nodes), bool)
    adjacency[:n_rows] = related
    adjacency[:, :n_rows] |= related.T
    np.fill_diagonal(adjacency, False)
    labels = np.arange(n_nodes)
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited).tolist():
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels.tolist()


def _group_consecutive_rows(
    batches: Batches, key_columns: int
) -> Iterator[list[tuple]]:
    """Group consecutive rows by their first ``key_columns`` columns."""
    rows = chain.from_iterable(
        zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch),
            strict=True,
        )
        for batch in batches
    )
    return (list(group) for _, group in groupby(rows, itemgetter(slice(key_columns))))


def _rows_to_batches(rows: Iterator[tuple], names: Sequence[str]) -> Batches:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk, strict=True)], names=names
        )
