"""Tests for suffix-array encoding and decoding against the ``sentencepiece`` library."""

from base64 import b64encode
from functools import cache
from pathlib import Path
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from condolake.llm.piece_lattice import occurrences
from condolake.llm.piece_model import PieceModel
from condolake.llm.queries import PIECE_MODEL, get_tokenizer_path
from condolake.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from condolake.llm.word_cache import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


def encode_to_lists(model, texts):
    return encode_texts(model, pa.array(texts, pa.string()), WordCache()).to_pylist()


def test_suffix_array_finds_all_occurrences():
    rng = np.random.default_rng(0)
    symbols = np.append(rng.integers(1, 3, 600), np.arange(300)).astype(np.uint16)
    pieces = [
        symbols[offset : offset + size].tolist()
        for offset in (0, 9, 850)
        for size in (1, 3, 16)
    ]
    padded_pieces = np.array(
        [piece + [0] * (16 - len(piece)) for piece in pieces], np.uint16
    )
    assert sorted(zip(*occurrences(padded_pieces, symbols), strict=True)) == [
        (row, start)
        for row, piece in enumerate(pieces)
        for start in range(len(symbols))
        if symbols[start : start + len(piece)].tolist() == piece
    ]


def test_bpe_encoding_matches_sentencepiece(model):
    rng = Random(0)
    pieces = model.normalizer.id_to_piece(model.matchable.tolist())
    texts = ["".join(rng.choices(pieces, k=30)).replace("▁", " ") for _ in range(1500)]
    texts += ["".join(rng.choices(" =-a\n", k=60)) for _ in range(300)]
    texts += [
        pattern * repeats + "x"
        for pattern in (" ", "a", "ab", "=", "▁")
        for repeats in range(70)
    ]
    texts += [generate_text(rng, 300, lang) for lang in SYLLABLES] + ["a" * 20_001]
    assert encode_to_lists(model, texts) == model.normalizer.encode(texts)


def test_long_texts_without_spaces_need_few_relaxation_steps(model):
    rng = Random(0)
    texts = [b64encode(rng.randbytes(150_000)).decode(), "家は静かです。" * 30_000]
    with patch.object(
        model.merges, "stay_apart", wraps=model.merges.stay_apart
    ) as merge_check_spy:
        assert encode_to_lists(model, texts) == model.normalizer.encode(texts)
    assert merge_check_spy.call_count < 200


def test_unigram_model_selects_highest_scoring_path(tmp_path):
    # Appending a second trainer_spec with model_type=1 gives a unigram model with the same vocabulary.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(get_tokenizer_path(PIECE_MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    unigram = PieceModel.load(str(path))
    rng = Random(0)
    texts = [generate_text(rng, 12, lang) for lang in SYLLABLES for _ in range(50)]
    assert unigram.merges is None
    processor = unigram.normalizer
    scores_by_id = unigram.scores.astype(float)
    scores_by_piece = {
        processor.id_to_piece(id_): scores_by_id[id_]
        for id_ in unigram.matchable.tolist()
    }

    @cache
    def best_score(suffix):
        split_points = [
            i for i in range(1, len(suffix) + 1) if suffix[:i] in scores_by_piece
        ]
        return max(
            (
                scores_by_piece[suffix[:i]] + best_score(suffix[i:])
                for i in split_points
            ),
            default=0,
        )

    for text, ids in zip(texts, encode_to_lists(unigram, texts), strict=True):
        assert processor.decode(ids) == text
        assert scores_by_id[ids].sum() == best_score(processor.normalize(text))


def test_decoding_arbitrary_ids_matches_sentencepiece(model):
    rng = Random(0)
    id_pool = [0, 1, 2, 28705, 35] * 20 + [
        *range(3, 300),
        *rng.sample(range(32_000), 100),
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(1, 7)) for _ in range(3000)]
    decoded = decode_ids(model, pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == model.normalizer.decode(sequences)
    invalid = pa.array([None, [], [None], [-1], [32_000]], pa.list_(pa.int32()))
    assert decode_ids(model, invalid).to_pylist() == [
        "",
        "",
        *[model.normalizer.decode([0])] * 3,
    ]


@pytest.mark.parametrize("text", [None, "", "\U0001f9ea"])
def test_encodes_batch_with_only_null_empty_or_emoji_text(model, text):
    assert encode_to_lists(model, [text]) == model.normalizer.encode([text or ""])


def test_round_trip_handles_edge_cases_and_duplicate_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(Random(0), 100_000)]
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL))
    docs_df = documents(
        spark, texts, [None] * len(texts), decoded=["stale"] * len(texts)
    )
    rows = codec.decode(codec.encode(docs_df)).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.ids for row in rows] == model.normalizer.encode(
        [text or "" for text in texts]
    )
    assert_extra_columns_unchanged(rows)
