"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from condolake.llm.minhash import MinHashSimilarity
from condolake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.builders import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)


def groups_by_brute_force(ids, texts, shingle_words):
    shingles = {}
    for doc_id, text in zip(ids, texts, strict=True):
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_words]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in combinations(ids, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            min_size
            and 100 * min_size >= 80 * max_size
            and components[a] is not components[b]
        ):
            intersection_size = len(shingles[a] & shingles[b])
            if 100 * intersection_size >= 80 * (
                min_size + max_size - intersection_size
            ):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n])) for n in ids
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force_when_hot_group_spans_many_blocks(
    spark, large_data_plans
):
    rng = Random(0)
    hot_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 4))
    texts = [
        *EDGE_CASE_TEXTS,
        "A",
        "É",
        "é",
        "a b c d e",
        "A b c d e f",
        "b c d e f g",
        *edit_chain,
    ]
    texts += [
        hot_text,
        long_text,
        apply_random_edits(rng, long_text, 900),
        *[hot_text.upper()] * 20,
    ]
    texts += [apply_random_edits(rng, hot_text, rng.randint(1, 9)) for _ in range(90)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)
    ]
    texts += [generate_text(rng, 30) for _ in range(60)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    groups = near_duplicate_groups(
        documents(spark, texts, ids), MinHashSimilarity(2), block_rows=8
    )
    assert row_multiset(groups) == row_multiset(groups_by_brute_force(ids, texts, 2))


def test_block_size_is_bounded_with_heavily_duplicated_rows_or_ids(spark):
    class BlockSizeCheckingSimilarity(MinHashSimilarity):
        def may_be_linked(self, signatures, rows):
            assert len(signatures) <= 60, f"a block of {len(signatures)} signatures"
            return super().may_be_linked(signatures, rows)

        def linked(self, texts, rows):
            assert len(texts) <= 60, f"a block of {len(texts)} texts"
            return super().linked(texts, rows)

    rng = Random(0)
    repeated_text, base_text, unrelated_text = (
        generate_text(rng, 120) for _ in range(3)
    )
    rows = [(1, repeated_text)] * 200 + [(2, apply_random_edits(rng, repeated_text, 2))]
    rows += [(5, apply_random_edits(rng, base_text, 2)) for _ in range(200)] + [
        (4, base_text)
    ]
    rows += [
        (5, unrelated_text),
        (6, apply_random_edits(rng, unrelated_text, 2)),
        (7, generate_text(rng, 120)),
    ]
    ids, texts = zip(*rows, strict=True)
    groups = near_duplicate_groups(
        documents(spark, texts, ids), BlockSizeCheckingSimilarity(2), block_rows=8
    )
    expected_components = {1: 1, 2: 1, 4: 4, 5: 4, 6: 4, 7: 7}
    assert row_multiset(groups, "doc_id", "component_id") == row_multiset(
        (n, expected_components[n]) for n in ids
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(Random(0), 300)
    texts = [text, text, f"{text} more", text, None, None, "other"]
    deduped = drop_near_duplicates(
        documents(spark, texts, [4, 4, 7, None, 1, 2, 3])
    ).collect()
    assert row_multiset([row.doc_id] for row in deduped) == row_multiset(
        [[4], [4], [None], [1], [2], [3]]
    )
    assert_extra_columns_unchanged(deduped)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 80])
def test_similarity_estimates_correct_for_hash_collisions(bits, shared):
    similarity = MinHashSimilarity(shingle_words=1, bits=bits)
    num_unique = (100 - shared) // 2
    texts = [
        " ".join(
            f"{pair}-{word}" for word in range(start, start + shared + num_unique)
        ).encode()
        for start in (0, num_unique)
        for pair in range(300)
    ]
    (sketches,) = similarity.sketch(
        [pa.record_batch({"doc_id": range(600), "text": texts})]
    )
    signatures = sketches["signature"].to_pylist()
    assert len(signatures[0]) == 256 * bits // 8
    estimates = similarity.estimate(signatures, 300).diagonal(300)
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.015)

    bands = np.array(sketches["bands"].to_pylist())
    band_match_rate = (bands[:300] == bands[300:]).mean()
    assert band_match_rate == pytest.approx(
        (shared / 100) ** similarity.band_rows, abs=0.015
    )
