"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``) and
``embeddings.parquet`` (``vec_id``, ``embedding``). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from condolake.llm.exact_duplicates import exact_duplicate_groups
from condolake.llm.language import identify_languages, train_language_model
from condolake.llm.minhash import MinHashSimilarity
from condolake.llm.mixing import mix_sources
from condolake.llm.near_duplicates import near_duplicate_groups
from condolake.llm.personal_data import find_personal_data, label_with_patterns
from condolake.llm.personal_patterns import KINDS
from condolake.llm.repeated_passages import remove_repeated_passages
from condolake.llm.sentence_pieces import PieceCodec
from condolake.llm.span_tagger import train_span_tagger
from condolake.llm.token_files import read_token_files, write_token_files
from condolake.llm.top_k import top_k_search
from condolake.runtime import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and return each one's offset, length and checksum."""
    folder = folder or new_scratch_path(spark, "token-files")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, tokenizer_path, end_id=1, by_word=True)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every twentieth vector, find the top ``k`` other vectors by quantised inner product."""

    def quantize(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_k_search(
        vectors.filter("vec_id % 20 = 0"), vectors, k, exclude_own_id=True
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents transitively, at a word bigram similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, MinHashSimilarity(shingle_words=2, threshold=0.8)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether decoding restores its text."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return codec.encode_and_check(docs).select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents per epoch for a training mix that rebalances the sources."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "epoch", "source_weight", "mix_order")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches."""
    docs = read_table(spark, data_dir, "documents")
    tagged_docs = find_personal_data(docs, train_span_tagger(label_with_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: ~span.learned)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return tagged_docs.select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(pattern_spans)).cast("bigint").alias("n_learned"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    model = train_language_model(docs.filter("NOT held_out").select("text", "lang"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated 200-byte passages, and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep per group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))
