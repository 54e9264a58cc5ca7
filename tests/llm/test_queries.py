"""Tests for the built-in corpus queries and the pipeline, using sample data and empty tables."""

import hashlib
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from condolake.llm import queries
from condolake.plans.catalog import equivalent_sql
from condolake.runtime import materialize
from tests.builders import row_multiset
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
)
from tests.llm.test_near_duplicates import groups_by_brute_force
from tests.llm.test_personal_data import spans_by_reference_regex
from tests.llm.test_repeated_passages import removal_by_brute_force


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_dir):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}").slice(0, 0), corpus_dir / name
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.nearest_embeddings]
)
def test_queries_match_equivalent_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), equivalent_sql(query), sample_dir)


def test_token_file_index(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert row_multiset(queries.token_file_index(spark, sample_dir)) == row_multiset(
        expected
    )


def test_near_duplicates(spark, sample_dir, texts):
    expected = groups_by_brute_force(texts.keys(), texts.values(), 2)
    assert row_multiset(queries.near_duplicates(spark, sample_dir)) == row_multiset(
        expected
    )


def test_repeated_passages(spark, sample_dir, texts):
    expected = []
    removals = removal_by_brute_force(texts.values(), 200)
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), removals, strict=True
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == row_multiset(
        expected
    )


def test_personal_data_spans(spark, sample_dir, texts):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = list(spans_by_reference_regex(texts[row.doc_id]))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(row.spans.split(",")) >= set(serialized_spans)
        assert spans or not row.spans or "+" in texts[row.doc_id]


def test_predicted_languages(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.predicted_languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert np.mean([row.lang_pred == row.lang for row in eval_rows]) >= 0.98


def test_piece_round_trip_encodes_once_without_shuffle(
    spark, sample_dir, texts, capsys
):
    result_df = queries.piece_round_trip(spark, sample_dir)
    assert row_multiset(result_df, "doc_id", "round_trip") == row_multiset(
        (doc_id, True) for doc_id in texts
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("(text#") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_index,
        queries.nearest_embeddings,
        queries.piece_round_trip,
        queries.personal_data_spans,
        queries.repeated_passages,
        queries.exact_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs_df = documents(spark, ["word", "12", None], lang=[None] * 3)
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, "")
    assert row_multiset(filtered_df, "text") == row_multiset([["word"]])


def test_each_pipeline_stage_transforms_corpus(spark):
    rng = Random(0)
    langs = [*SYLLABLES] * 30
    clean_texts = [generate_text(rng, 150, lang) for lang in langs]
    texts = [
        *clean_texts,
        None,
        "12 34",
        clean_texts[1].replace(" ", "\t"),
        f"{clean_texts[2]} eau",
        clean_texts[3],
    ]
    sources = ["large"] * 100 + [None] * 25
    labels = [*langs, "aa", None, "bb", None, "dd"]
    docs_df = documents(
        spark, texts, [*range(124), 3], lang=labels, source=sources, score=labels
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns[:5] == ["doc_id", "text", "lang", "source", "score"]
        docs_df = materialize(stage(spark, docs_df, ""))
        rows = docs_df.collect()
        ids_by_stage.append(sorted(row.doc_id for row in rows))
    assert ids_by_stage[:3] == [
        sorted([*range(120), 3, 122, 123]),
        [*range(120), 123],
        [*range(120)],
    ]
    source_counts = Counter(row.source for row in rows)
    assert source_counts["large"] < 80 and source_counts[None] > 35
    assert ids_by_stage[4] == ids_by_stage[3]
    assert all(
        row.n_tokens == len(row.ids) > 150 and row.score == row.lang for row in rows
    )
    assert all(row.round_trip for row in rows)
    assert_extra_columns_unchanged(rows)
