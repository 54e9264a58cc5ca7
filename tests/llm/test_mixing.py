"""Tests for temperature-based source mixing: exponent, token budgets and per-epoch shuffling."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from condolake.llm.mixing import MixTarget, mix_sources
from tests.builders import row_multiset
from tests.llm.corpus import assert_extra_columns_unchanged, documents

SIZES = np.array([9000.0, 900, 90, 10])


def weights_for(target, sizes=SIZES):
    powers = sizes ** target.exponent(sizes, np.ones(len(sizes)))
    return powers / powers.sum()


def test_exponent_flattens_weights_only_to_target_entropy():
    weights = weights_for(MixTarget(entropy=0.8, max_epochs=math.inf))
    assert -(weights @ np.log(weights)) / math.log(4) == pytest.approx(0.8)
    assert weights_for(MixTarget(entropy=0.1)) == pytest.approx(SIZES / SIZES.sum())


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = weights_for(MixTarget(entropy=1, max_epochs=4, budget_share=0.5))
    assert (weights * 0.5 * SIZES.sum() / SIZES).max() == pytest.approx(4)
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(max_epochs=2, budget_share=3)


def test_sources_fill_token_budgets_with_full_epochs_first(spark, large_data_plans):
    rng = Random(0)
    sources = ["hot"] * 900 + [None] * 120 + ["null"] * 40 + ["wordless"] * 2
    texts = [" w\n" * rng.randrange(21) or None for _ in sources[:-2]] + [None, " "]
    docs = documents(spark, texts, [None, *range(1, len(texts))], source=sources)
    target = MixTarget(entropy=0.85, max_epochs=5, budget_share=1)
    mixed = mix_sources(docs, target, block_tokens=150).collect()

    input_tokens = Counter()
    sampled_tokens = Counter()
    for source, text in zip(sources[:-2], texts, strict=False):
        input_tokens[source] += len((text or "").split())
    for row in mixed:
        sampled_tokens[row.source] += len((row.text or "").split())
    assert sampled_tokens.keys() == input_tokens.keys()
    for source, weight in zip(
        input_tokens,
        weights_for(target, np.array([*input_tokens.values()])),
        strict=True,
    ):
        budget = weight * input_tokens.total()
        assert abs(sampled_tokens[source] - budget) <= 10.5
        sample_counts = Counter(row.doc_id for row in mixed if row.source == source)
        full_epochs = int(budget / input_tokens[source])
        assert set(sample_counts.values()) <= {full_epochs, full_epochs + 1}
        assert not full_epochs or len(sample_counts) == sources.count(source)

    def get_ordered_blocks(epoch):
        rows = [row for row in mixed if (row.source, row.epoch) == ("null", epoch)]
        positions = sorted({row.mix_order for row in rows})
        return [
            sorted(row.doc_id for row in rows if row.mix_order == pos)
            for pos in positions
        ]

    epoch_blocks = [get_ordered_blocks(epoch) for epoch in range(3)]
    assert sorted(epoch_blocks[0]) == sorted(epoch_blocks[1]) == sorted(epoch_blocks[2])
    assert not epoch_blocks[0] == epoch_blocks[1] == epoch_blocks[2]
    assert row_multiset(
        mix_sources(docs.repartition(5), target, block_tokens=150)
    ) == row_multiset(mixed)
    assert_extra_columns_unchanged(mixed)


def test_single_source_with_full_budget_keeps_long_and_duplicate_rows(spark):
    docs = documents(spark, ["w " * 600_000, "a", "a"], [1, 2, 2], source=["s"] * 3)
    mixed = mix_sources(docs, MixTarget(budget_share=1))
    assert row_multiset(mixed, "doc_id", "epoch", "source_weight") == row_multiset(
        [(1, 0, 1), (2, 0, 1), (2, 0, 1)]
    )
