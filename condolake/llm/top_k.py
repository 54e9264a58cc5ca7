"""Exact top-k inner-product search.

Queries are partitioned into blocks and candidates into shards. A task scores each block-shard
pair with tiled matrix multiplication and keeps only the top ``k`` per query. The partial results
are then combined in a tree reduction that merges at most ``fan_in`` lists per query at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from condolake.llm.workers import ship_package
from condolake.runtime import materialize

_SCORES_PER_TILE = 1 << 21
_LONG_MAX = 2**63 - 1


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    block_rows: int = 16_384,
    shard_rows: int = 32_768,
    fan_in: int = 4,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an ``embedding`` array. Ties go to the smaller ``vec_id``.
    If both have integer embeddings, scores are exact 64-bit integers that saturate on overflow;
    otherwise they are doubles. Shorter vectors are treated as zero-padded.

    Rows with a null id, a null vector, or a null or non-finite vector element are dropped.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. The result is
    empty if either input is empty.

    Args:
        exclude_own_id: Exclude the candidate with the same id as the query.
        block_rows: Approximate number of queries per task.
        shard_rows: Approximate number of candidates per task.
        fan_in: Maximum number of partial result lists merged per query at a time.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = queries.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        materialize(_prepare_vectors(df, numeric_type)) for df in (queries, candidates)
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = math.ceil(
        max(
            candidates.count() / shard_rows,
            spark.sparkContext.defaultParallelism / n_blocks,
        )
    )

    def search_shard(
        key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        top_k = _top_k_in_shard(block, shard.sort_by("vec_id"), k, exclude_own_id)
        return top_k.append_column("shard", pa.repeat(key[1], len(top_k)))

    ship_package(spark)
    query_blocks = queries.select(
        "*",
        _hash_bucket(n_blocks).alias("block"),
        _explode_buckets(n_shards).alias("shard"),
    )
    candidate_shards = candidates.select(
        "*",
        _explode_buckets(n_blocks).alias("block"),
        _hash_bucket(n_shards).alias("shard"),
    )
    partial_top_k = (
        query_blocks.groupBy("block", "shard")
        .cogroup(candidate_shards.groupBy("block", "shard"))
        .applyInArrow(
            search_shard,
            f"query_id bigint, best array<struct<negated: {numeric_type}, vec_id: bigint>>, shard int",
        )
    )
    hits = _tree_merge_top_k(partial_top_k, n_shards, k, fan_in).select(
        "query_id", posexplode("best").alias("place", "hit")
    )
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.negated AS score"
    )


def _prepare_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(col("embedding").cast(f"array<{numeric_type}>")).alias("embedding"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _tree_merge_top_k(
    partial_top_k: DataFrame, n_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Merge per-shard results into one sorted top-k list per query."""
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while n_shards > fan_in:
        parent = floor(col("shard") / fan_in).alias("shard")
        partial_top_k = partial_top_k.groupBy("query_id", parent).agg(merged)
        n_shards = math.ceil(n_shards / fan_in)
    return partial_top_k.groupBy("query_id").agg(merged)


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` in no guaranteed order. ``shard`` must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"])
    candidates = _to_matrix(shard["embedding"])
    score_dtype = queries.dtype
    dim = min(queries.shape[1], candidates.shape[1])
    queries, candidates = _cast_for_exact_matmul(queries[:, :dim], candidates[:, :dim])

    n_hits = min(k + exclude_own_id, len(candidate_ids))
    top_indices = np.zeros((len(query_ids), n_hits), np.intp)
    scores = np.zeros(top_indices.shape, score_dtype)
    tile_rows = max(1, _SCORES_PER_TILE // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids) if n_hits else 0, tile_rows):
        rows = slice(start, start + tile_rows)
        tile = queries[rows] @ candidates.T
        if tile.dtype == object:
            tile = tile.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        top_indices[rows] = _top_k_indices(tile, n_hits)
        scores[rows] = np.take_along_axis(tile, top_indices[rows], axis=1)

    hit_ids = candidate_ids[top_indices]
    keep_mask = (hit_ids != query_ids[:, None]) | (not exclude_own_id)
    hits = pa.StructArray.from_arrays(
        [-scores[keep_mask], hit_ids[keep_mask]], ["negated", "vec_id"]
    )
    hits_per_query = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(keep_mask.sum(axis=1))), hits
    )
    return pa.table({"query_id": query_ids, "best": hits_per_query})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer matrices to the fastest dtype that keeps their product exact.

    Float multiplication is much faster, and is exact as long as every sum fits the mantissa.
    """
    if left.dtype.kind == "f":
        return left, right
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    score_bound = math.prod(max_abs) * left.shape[1]
    dtype_limits = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, _LONG_MAX))
    dtype = next(
        (dtype for dtype, limit in dtype_limits if score_bound <= limit), object
    )
    return left.astype(dtype), right.astype(dtype)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero(~(scores < kth_scores))
    columns = columns[np.lexsort((columns, -scores[rows, columns], rows))]
    return columns[
        np.searchsorted(rows, np.arange(len(scores)))[:, None] + np.arange(k)
    ]
