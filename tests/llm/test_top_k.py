"""Tests for exact top-k search against a brute-force sort of all dot products."""

from random import Random

from condolake.llm.top_k import top_k_search
from tests.builders import row_multiset


def make_embeddings_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    ).selectExpr("*", "'clash' AS shard", "'clash' AS score")


def test_handles_ties_and_duplicate_vectors_across_blocks_and_shards(spark):
    rng = Random(0)
    rows = [
        (n - 50, rng.choices(range(-2, 3), k=rng.randint(0, 4))) for n in range(200)
    ]
    rows += [(n, [2, 2, 2, 2]) for n in range(1000, 1100)]
    invalid_rows = [(None, [9]), (2000, None), (2020, [9, None])]
    df = make_embeddings_df(spark, rows + rows[:20] + invalid_rows)
    options = {"block_rows": 4, "shard_rows": 30, "fan_in": 2}
    result_df = top_k_search(
        df.filter("vec_id % 20 = 0"), df, 7, exclude_own_id=True, **options
    )

    expected = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        candidates = [row for row in rows if row[0] != query_id]
        scored = sorted(
            (-sum(map(int.__mul__, query, candidate)), id_)
            for id_, candidate in candidates
        )
        expected += [
            (query_id, n + 1, id_, -score) for n, (score, id_) in enumerate(scored[:7])
        ]
    assert row_multiset(result_df) == row_multiset(expected)


def test_integer_scores_are_exact_and_saturate_on_overflow(spark):
    queries_df = make_embeddings_df(spark, [(0, [2**30 + 1])])
    candidates_df = make_embeddings_df(
        spark, [(1, [1]), (2, [2**30 + 1]), (3, [2**62]), (4, [-(2**63)])]
    )
    assert row_multiset(
        top_k_search(queries_df, candidates_df, 20), "rank", "vec_id", "score"
    ) == row_multiset(
        [
            (1, 3, 2**63 - 1),
            (2, 2, (2**30 + 1) ** 2),
            (3, 1, 2**30 + 1),
            (4, 4, 1 - 2**63),
        ]
    )


def test_scores_floats_as_doubles_and_skips_non_finite_vectors(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [0.25, -1.0]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
    ]
    df = make_embeddings_df(spark, rows, "float")
    assert row_multiset(top_k_search(df, df, 1)) == row_multiset(
        [(1, 1, 1, 1.25), (2, 1, 2, 1.0625)]
    )
