"""Near-duplicate detection with b-bit MinHash.

1. Sketch every text and pick one representative per distinct shingle set.
2. Bucket the representatives by LSH band.
3. Within each bucket, use bit counts on the packed signatures to prune clearly dissimilar pairs.
   The remaining pairs connect the texts into *candidate groups*.
4. Within each candidate group, verify matches on the full sets. Only these texts are shuffled.
5. Compute the near-duplicate groups as the connected components of the verified edges.

Steps 2 to 4 identify a text by its ``version``, a hash of id and text. Duplicate rows therefore
count once, and texts that share an id are still distributed across tasks. Verified edges use the
real ids, so a version hash collision only causes some extra comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    struct,
    try_sum,
    xxhash64,
)

from condolake.llm.bloom import BloomFilter
from condolake.llm.linking import build_spanning_edges
from condolake.llm.minhash import SKETCH_SCHEMA, MinHashSimilarity
from condolake.llm.rows import (
    materialize_with_cleanup,
    with_group_aggregates,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from condolake.llm.workers import map_batches
from condolake.operators.graph import connected_components
from condolake.runtime import materialize

DEFAULT_BLOCK_ROWS = 1024

# Byte budget per block row, so that blocks are bounded by both row count and total text size.
_BYTES_PER_BLOCK_ROW = 2048


def near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Rows with a null id, null text or no words never match. Rows that share an id count as
    one document with all of their edges. Empty input returns an empty result.

    Args:
        block_rows: Approximate number of documents on each side of a task's pairwise comparison.
            Does not affect the result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.withColumn("version", xxhash64("doc_id", "text"))

    def build_groups() -> DataFrame:
        schema = f"doc_id bigint, version bigint, {SKETCH_SCHEMA}"
        sketches = materialize(map_batches(texts, similarity.sketch, schema))
        valid_df = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        digest_groups = materialize(
            with_group_aggregates(valid_df, ["digest"], first=F.min("doc_id"))
        )
        exact_edges = digest_groups.filter("doc_id != first").selectExpr(
            "doc_id AS a", "first AS b"
        )
        candidates = _find_candidate_groups(
            digest_groups.filter("doc_id = first"), similarity, block_rows
        )
        verified_edges = _build_verified_edges(
            texts, candidates, similarity, block_rows
        )
        components = with_group_aggregates(
            connected_components(exact_edges.union(verified_edges)),
            ["component"],
            smallest=F.min("node"),
        )
        component_id = coalesce("smallest", "doc_id")
        return sketches.join(components, col("doc_id") == col("node"), "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, with all input columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity, block_rows)
        .filter("NOT kept")
        .select("doc_id")
    )
    may_be_duplicate = BloomFilter.of(duplicate_ids, col("doc_id")).may_hold(
        col("doc_id")
    )
    packed_df = pack_rows(docs, doc_id=col("doc_id").cast("bigint"))
    false_positives = packed_df.filter(may_be_duplicate).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return unpack_rows(packed_df.filter(~may_be_duplicate)).union(
        unpack_rows(false_positives)
    )


def _find_candidate_groups(
    sketches: DataFrame, similarity: MinHashSimilarity, block_rows: int
) -> DataFrame:
    """Return ``version``, ``group`` and the band ``collisions`` count for each candidate text."""
    bands = with_group_aggregates(
        sketches.select("version", explode("bands").alias("band")),
        ["band"],
        size=count("*"),
        pivot=F.min("version"),
        checksum=try_sum(F.hash("version")),
    )
    # Close duplicates collide in most bands. Key buckets by their members to check each only once.
    buckets = materialize(
        bands.filter("size > 1")
        .groupBy(
            "version",
            "size",
            "pivot",
            xxhash64("size", "pivot", "checksum").alias("group"),
        )
        .agg(F.sum(col("size") - 1).alias("collisions"))
    )
    signatures = sketches.selectExpr("version", "signature AS payload").distinct()
    members = buckets.join(signatures, "version").select(
        "group",
        col("version").alias("doc_id"),
        "payload",
        lit(1 / block_rows).alias("load"),
        ceil(col("size") / block_rows).alias("blocks"),
        "pivot",
    )
    edges = build_spanning_edges(
        members, similarity.may_be_linked, expr("doc_id = pivot")
    )
    components = connected_components(edges).toDF("version", "group")
    collisions = buckets.groupBy("version").agg(F.sum("collisions").alias("collisions"))
    return materialize(components.join(collisions, "version"))


def _build_verified_edges(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: MinHashSimilarity,
    block_rows: int,
) -> DataFrame:
    may_be_candidate = BloomFilter.of(candidates, col("version")).may_hold(
        col("version")
    )
    row_weight = ceil(greatest(length("text"), lit(1)) / _BYTES_PER_BLOCK_ROW)
    distinct_texts = texts.filter(may_be_candidate).distinct()
    candidate_texts = materialize(
        distinct_texts.join(candidates, "version").withColumn("rows_taken", row_weight)
    )
    # The pivot is the text with the most collisions: likely the original that most duplicates match.
    with_group_stats = with_group_aggregates(
        candidate_texts,
        ["group"],
        rows_in_all=F.sum("rows_taken"),
        central=F.max(struct("collisions", "doc_id", "version")),
    )
    members = with_group_stats.select(
        "group",
        "doc_id",
        col("text").alias("payload"),
        (col("rows_taken") / block_rows).alias("load"),
        ceil(col("rows_in_all") / block_rows).alias("blocks"),
        col("central.doc_id").alias("pivot"),
        expr("doc_id = central.doc_id AND version = central.version").alias("is_pivot"),
    )
    return build_spanning_edges(members, similarity.linked, col("is_pivot"))
