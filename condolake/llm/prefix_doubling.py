"""Rank suffixes by distributed prefix doubling (Manber and Myers, 1993).

A position's rank gives its sort order among all prefixes of the current length; equal prefixes
share a rank. Each iteration pairs a position's rank with the rank at an increasing offset, sorts
the pairs in Spark, and re-ranks them. A position whose prefix has become unique stays unique, so
it is discarded immediately (Dementiev, Kärkkäinen, Mehnert and Sanders, 2008).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lead,
    size,
)

from condolake.llm.workers import Batches, map_batches
from condolake.runtime import materialize

# A rank is the partition id followed by this many bits for the row index within the partition.
_POSITION_BITS = 38


def rank_prefixes(
    cells: DataFrame, cell_bytes: int, n_cells: int, text_slots: int
) -> DataFrame:
    """Return ``position`` and ``rank`` for each duplicated sequence of ``n_cells`` cells.

    Args:
        cells: The ``position`` and ``content`` of each cell. Cells of the same text are
            ``cell_bytes`` apart and share the same value of ``position DIV text_slots``.
    """
    text_window = Window.partitionBy(expr(f"position DIV {text_slots}")).orderBy(
        "position"
    )
    ranks, prefix_len = rank_duplicate_keys(cells), 1
    while prefix_len < n_cells and not ranks.isEmpty():
        offset = min(prefix_len, n_cells - prefix_len)
        # If an intermediate position was discarded, the longer prefix contains a unique substring.
        is_contiguous = col("reached") == col("position") + offset * cell_bytes
        pairs = ranks.select(
            "position",
            col("rank").alias("first"),
            lead("rank", offset).over(text_window).alias("second"),
            lead("position", offset).over(text_window).alias("reached"),
        )
        ranks = rank_duplicate_keys(pairs.filter(is_contiguous).drop("reached"))
        prefix_len = prefix_len + offset
    return ranks


def rank_duplicate_keys(df: DataFrame) -> DataFrame:
    """Sort by all columns except ``position``, and rank the positions with duplicate keys.

    Range partitioning includes the position, so hot keys are spread across partitions to avoid
    skew. Runs of equal keys at partition boundaries, two per partition, are merged afterwards.
    """
    keys = [name for name in df.columns if name != "position"]
    sorted_df = df.repartitionByRange(*keys, "position").sortWithinPartitions(*keys)
    schema = "position bigint, rank bigint, shared boolean, border string"
    local_ranks = materialize(
        map_batches(sorted_df.select("position", *keys), _rank_sorted_partition, schema)
    )
    rank_mapping = (
        local_ranks.filter("border IS NOT NULL")
        .groupBy("border")
        .agg(collect_set("rank").alias("ranks"))
        .filter(size("ranks") > 1)
        .select(explode("ranks").alias("rank"), array_min("ranks").alias("joined"))
    )
    return (
        local_ranks.join(broadcast(rank_mapping), "rank", "left")
        .filter("shared OR joined IS NOT NULL")
        .select("position", coalesce("joined", "rank").alias("rank"))
    )


def _rank_sorted_partition(batches: Batches) -> Batches:
    """Rank a sorted partition, storing the keys of its first and last rows in ``border``.

    The last row of each batch is buffered until the next batch shows whether its run continues.
    """
    row_id = first_row_id = TaskContext.get().partitionId() << _POSITION_BITS
    buffered = []
    ranks = np.array([row_id])
    is_duplicate = np.array([False])
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        same_key = reduce(
            pc.and_, (pc.equal(key[1:], key[:-1]) for key in rows.columns[1:])
        )
        same_key = same_key.to_numpy(zero_copy_only=False)
        row_ids = row_id + np.arange(len(rows))
        ranks = np.maximum.accumulate(
            np.where(np.append(True, same_key), ranks[-1], row_ids)
        )
        is_duplicate = np.append(is_duplicate[-1], same_key) | np.append(
            same_key, False
        )
        yield _build_rank_batch(
            rows[:-1], ranks[:-1], is_duplicate[:-1], row_ids[:-1] == first_row_id
        )
        buffered, row_id = [rows[-1:]], row_ids[-1]
    for last_row in buffered:
        yield _build_rank_batch(
            last_row, ranks[-1:], is_duplicate[-1:], np.array([True])
        )


def _build_rank_batch(
    rows: pa.RecordBatch,
    ranks: np.ndarray,
    is_duplicate: np.ndarray,
    is_boundary: np.ndarray,
) -> pa.RecordBatch:
    """Return the duplicate and partition boundary rows. Only the first row can be a boundary."""
    key = repr([column[:1].to_pylist() for column in rows.columns[1:]])
    boundary_key = pc.if_else(is_boundary, key, pa.scalar(None, pa.string()))
    columns = {
        "position": rows["position"],
        "rank": ranks,
        "shared": is_duplicate,
        "border": boundary_key,
    }
    return pa.record_batch(columns).filter(is_duplicate | is_boundary)
