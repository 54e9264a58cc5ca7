"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the
previous stage. All but the last preserve their input columns. The handling of nulls, ties and
duplicate rows is documented with each operator in :mod:`condolake.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from condolake.llm.exact_duplicates import drop_exact_duplicates
from condolake.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from condolake.llm.minhash import MinHashSimilarity
from condolake.llm.mixing import mix_sources
from condolake.llm.near_duplicates import drop_near_duplicates
from condolake.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from condolake.llm.rows import pack_rows, unpack_rows
from condolake.llm.sentence_pieces import PieceCodec
from condolake.runtime import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts without letters and texts whose language is ambiguous.

    The model is trained on the documents that have a ``lang`` label. If none are labelled, the
    ambiguity check is skipped and only texts without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored = identify_languages(_select_with_row_struct(docs, "text"), model)
    return unpack_rows(
        scored.filter((col("lang_pred") != UNDETERMINED) & ~col("ambiguous"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs, MinHashSimilarity(shingle_words=5, threshold=0.8))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice appears twice."""
    return unpack_rows(
        mix_sources(_select_with_row_struct(docs, "doc_id", "source", "text"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and token count, ``n_tokens``.

    ``round_trip`` indicates whether decoding the ids reproduces the original text.
    """
    encoded = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL)).encode_and_check(docs)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint")).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``, storing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a struct of the full row, so an operator cannot alter the row."""
    return pack_rows(docs, **{name: col(name) for name in columns})
