"""Tests for language identification on held-out texts in synthetic languages."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from condolake.llm.language import (
    identify_languages,
    build_output_code,
    train_language_model,
)
from tests.builders import row_multiset
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    langs = ["aa"] * 200 + [*SYLLABLES] * 20
    texts = [generate_text(rng, 100, lang) for lang in langs] + [
        None,
        "123",
        "unlabelled",
    ]
    return train_language_model(
        documents(spark, texts, lang=[*langs, "xx", "xx", None]), 1000
    )


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 14)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    assert (
        min((a != b).sum() for a, b in combinations(build_output_code(languages), 2))
        >= distance
    )


def test_corrects_any_single_bit_error(model):
    assert model.languages == tuple(SYLLABLES)
    for lang_index, codeword in enumerate(model.code):
        corrupted_codewords = 3 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert set(model.decode(corrupted_codewords).argmax(axis=1)) == {lang_index}


def test_identifies_language_of_held_out_texts(spark, model):
    rng = Random(1)
    langs = [*SYLLABLES] * 50
    texts = [generate_text(rng, rng.randint(3, 40), lang).title() for lang in langs]
    rows = identify_languages(
        documents(spark, texts, lang=langs, score=langs), model
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.ambiguous for row in rows])
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert_extra_columns_unchanged(rows)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = Random(2)
    long_text = f"{generate_text(rng, 10_000, 'aa')} {generate_text(rng, 90_000, 'cc')}"
    texts = [None, "", "12 ² Ⅳ _", "家は静か", long_text, long_text]
    rows = identify_languages(documents(spark, texts, [None] * 6), model).collect()
    assert [row[-3:] for row in rows[:3]] == [("und", 0, False)] * 3
    assert rows[3].ambiguous
    assert rows[4].lang_pred == rows[5].lang_pred == "cc"


@pytest.mark.parametrize(("lang", "expected"), [("aa", ("aa", 1)), (None, ("und", 0))])
def test_handles_model_with_one_or_no_languages(spark, lang, expected):
    docs = documents(spark, ["word"], lang=[lang])
    predictions = identify_languages(docs, train_language_model(docs))
    assert row_multiset(predictions, "lang_pred", "score") == row_multiset([expected])
