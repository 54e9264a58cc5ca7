"""Tests for Bloom filters and the exact deduplication built on them."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import col

from condolake.llm.bloom import BloomFilter
from condolake.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from tests.builders import row_multiset
from tests.fixtures import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(4000), col("id"))
    matches = (
        spark.range(24_000)
        .filter(bloom.may_hold(col("id")))
        .toArrow()["id"]
        .to_pylist()
    )
    assert set(matches) >= set(range(4000))
    assert len(matches) < 4000 + 200


def test_duplicate_filter_matches_all_duplicates_and_few_unique_keys(spark):
    keys = (
        spark.range(8000)
        .union(spark.range(300))
        .union(spark.range(3000).selectExpr("7L"))
    )
    bloom = BloomFilter.repeats(keys, col("id"))
    matches = (
        spark.range(8000).filter(bloom.may_hold(col("id"))).toArrow()["id"].to_pylist()
    )
    assert set(matches) >= set(range(300))
    assert len(matches) < 300 + 80


def test_unique_keys_do_not_saturate_small_duplicate_filter(spark):
    keys = spark.range(500_000).union(spark.range(300))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        bloom = BloomFilter.repeats(keys, col("id"), max_bytes=2048)
    matches = (
        spark.range(500_000)
        .filter(bloom.may_hold(col("id")))
        .toArrow()["id"]
        .to_pylist()
    )
    assert bloom.size_in_bytes == 2048
    assert set(matches) >= set(range(300))
    assert len(matches) < 2000


@pytest.mark.parametrize("filter_bytes", [32, 1 << 20], ids=["saturated", "roomy"])
def test_duplicate_groups_match_brute_force(spark, large_data_plans, filter_bytes):
    rng = Random(0)
    long_text = generate_text(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\u00a0b",
        "A b",
        long_text,
        long_text.replace(" ", "\n"),
    ]
    texts += [generate_text(rng, 2) for _ in range(200)] + [
        "hot" + " " * (n % 3) for n in range(100)
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    dedup_keys = [b"".join((text or "").encode().split()) for text in texts]
    expected = []
    for doc_id, key in zip(ids, dedup_keys, strict=True):
        group = [
            (-len(texts[n] or ""), ids[n])
            for n in range(len(ids))
            if dedup_keys[n] == key
        ]
        keep_id = min(group)[1]
        digest = hashlib.sha256(key).hexdigest()
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    assert row_multiset(
        exact_duplicate_groups(documents(spark, texts, ids), filter_bytes)
    ) == row_multiset(expected)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    texts = ["x y", "x y", "xy", "z", "z", None, " ", "alone"]
    deduped = drop_exact_duplicates(
        documents(spark, texts, [5, 5, 1, None, 9, 2, 3, None])
    ).collect()
    assert row_multiset(row[:2] for row in deduped) == row_multiset(
        [(5, "x y"), (9, "z"), (3, " "), (None, "alone")]
    )
    assert_extra_columns_unchanged(deduped)


def test_non_candidate_rows_are_not_shuffled(spark, large_data_plans, capsys):
    drop_exact_duplicates(documents(spark, ["a", "a", "b"])).explain()
    first_branch = capsys.readouterr().out.split("Union")[1].split("\n   +-")[0]
    assert "ArrowEvalPython" in first_branch
    assert "Exchange" not in first_branch


def test_candidate_duplicates_are_shuffled_once(spark, large_data_plans, capsys):
    drop_exact_duplicates(documents(spark, ["a", "a", "b"])).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        sum(bool(re.search(r"\b(row|first)#", columns)) for columns in exchange_inputs)
        == 1
    )
