"""Tests for prefix doubling and repeated passage removal against brute-force window counts."""

import re
from collections import Counter
from random import Random

import pytest

from condolake.llm.prefix_doubling import rank_prefixes
from condolake.llm.repeated_passages import remove_repeated_passages
from tests.builders import row_multiset
from tests.fixtures import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)

SMALL_BATCH_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def removal_by_brute_force(texts, size):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + size]
        for data in encoded_texts
        for n in range(len(data) - size + 1)
    )
    for data in encoded_texts:
        mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if counts[data[start : start + size]] > 1:
                mask[start : start + size] = b"x" * size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield spans, bytes(
            byte for byte, is_removed in zip(data, mask, strict=True) if not is_removed
        )


def test_ranks_follow_prefix_order_across_batches_and_partitions(spark):
    text = "".join(Random(0).choices("aaaab", k=400))
    cells_df = spark.createDataFrame(
        list(enumerate(text)), "position bigint, content string"
    )
    with session_settings(spark, SMALL_BATCH_CONFIG):
        ranks = dict(rank_prefixes(cells_df, 1, n_cells=7, text_slots=200).collect())
    prefixes = {
        start: text[start : start + 7] for start in range(400) if start % 200 <= 193
    }
    counts = Counter(prefixes.values())
    assert set(ranks) == {
        start for start, prefix in prefixes.items() if counts[prefix] > 1
    }
    ranked = sorted({(rank, prefixes[start]) for start, rank in ranks.items()})
    assert [prefix for _, prefix in ranked] == sorted(
        p for p, n in counts.items() if n > 1
    )
    assert len(dict(ranked)) == len(ranked)


@pytest.mark.parametrize("size", [200, 19])
def test_passage_removal_matches_brute_force(spark, large_data_plans, size):
    rng = Random(size)

    def random_text(length):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=length))

    passages = [
        random_text(size + extra) for extra in (-1, 0, 1, 24, 25, 90) for _ in range(8)
    ]
    shared_text = random_text(2 * size)
    split_text = random_text(size + 10)
    long_text = generate_text(rng, 20_000, "dd")
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * size,
        "b" * (size + 1),
        "é" * size,
        "abc" * size,
        long_text,
    ]
    for passage in passages * 2:
        texts.append(
            random_text(rng.randrange(99)) + passage + random_text(rng.randrange(99))
        )
    texts += [
        random_text(30) + shared_text[rng.randrange(40) :] + random_text(9)
        for _ in range(60)
    ]
    texts += [
        split_text[: size // 2],
        split_text[size // 2 :],
        split_text,
        long_text[5000:6000],
        *[random_text(300)] * 40,
    ]
    texts += [random_text(size) * 2]
    texts += ["".join(rng.choices("x" * size + "y", k=900)) for _ in range(9)]
    docs_df = documents(
        spark, texts, [rng.choice([None, 0, 1, n]) for n in range(len(texts))]
    )

    rows = remove_repeated_passages(docs_df, size).collect()
    actual = [
        (row.text, (tuple(map(tuple, row.removed_spans)), row.kept_bytes))
        for row in rows
    ]
    assert row_multiset(actual) == row_multiset(
        zip(texts, removal_by_brute_force(texts, size), strict=True)
    )
    assert_extra_columns_unchanged(rows)
