"""Two-pass exact deduplication using a Bloom filter.

The first pass hashes every text and builds a filter of candidate duplicates. The second pass
shuffles and compares only the candidates; all other rows are unique and skip the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group keeps the text with the most code points, with ties broken by the smallest
``doc_id`` (nulls last).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
)

from condolake.functions.once import evaluate_once
from condolake.llm.bloom import DEFAULT_MAX_BYTES, BloomFilter
from condolake.llm.rows import (
    with_group_aggregates,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from condolake.runtime import materialize

_WHITESPACE = " \t\n\v\f\r"


def exact_duplicate_groups(
    docs_df: DataFrame, max_filter_bytes: int = DEFAULT_MAX_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Fully identical rows each count towards ``group_size`` and all get the same output values.
    Empty input produces an empty result.

    Args:
        max_filter_bytes: Maximum size of the broadcast Bloom filter. Does not affect the result.
    """
    digests_df, bloom_filter = _build_digests_and_filter(docs_df, max_filter_bytes)
    probed_df = materialize(
        digests_df.withColumn("suspect", bloom_filter.may_hold(col("digest")))
    )
    unique_df = probed_df.filter("NOT suspect").withColumns(
        {"best": _dedup_sort_key(), "group_size": lit(1).cast("bigint")}
    )
    return unique_df.unionByName(_with_group_stats(probed_df.filter("suspect"))).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("best") == _dedup_sort_key()).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, max_filter_bytes: int = DEFAULT_MAX_BYTES
) -> DataFrame:
    """Return exactly one row per text, with all its columns, even if rows are fully identical."""
    digests_df, bloom_filter = _build_digests_and_filter(docs_df, max_filter_bytes)
    best_keys_df = (
        digests_df.filter(bloom_filter.may_hold(col("digest")))
        .groupBy("digest")
        .agg(F.min(_dedup_sort_key()).cast("string").alias("copy"))
    )
    hashed_df = pack_rows(docs_df, **_dedup_columns())
    is_candidate = bloom_filter.may_hold(col("digest"))
    # Duplicates of a text have different sort keys, so shuffling on digest and sort key avoids
    # skew. Rows that match on both are combined map-side. The deduplication and the join share
    # a single shuffle.
    deduplicated_df = (
        hashed_df.filter(is_candidate)
        .withColumn("copy", _dedup_sort_key().cast("string"))
        .dropDuplicates(best_keys_df.columns)
        .join(best_keys_df, best_keys_df.columns, "left_semi")
    )
    return unpack_rows(hashed_df.filter(~is_candidate)).union(
        unpack_rows(deduplicated_df)
    )


def _build_digests_and_filter(
    docs_df: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, BloomFilter]:
    digests_df = materialize(pack_rows(docs_df, **_dedup_columns()).drop("row"))
    return digests_df, BloomFilter.repeats(digests_df, col("digest"), max_filter_bytes)


def _dedup_columns() -> dict[str, Column]:
    stripped_text = reduce(
        lambda text, char: replace(text, lit(char)), _WHITESPACE, text_or_empty()
    )
    return {
        "doc_id": col("doc_id"),
        "code_points": length(text_or_empty()),
        "digest": evaluate_once(unhex(sha2(stripped_text, 256))),
    }


def _dedup_sort_key() -> Column:
    """Return a sort key that is lowest for the row to keep in each duplicate group."""
    return struct(
        (-col("code_points")).alias("brevity"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
    )


def _with_group_stats(candidates_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        candidates_df, ["digest"], best=F.min(_dedup_sort_key()), group_size=count("*")
    )
