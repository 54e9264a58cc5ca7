"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword of -1/+1 values, and one logistic classifier per bit is
trained on hashed byte n-grams. Prediction picks the language whose codeword has the lowest loss,
with each bit's loss weighted by that classifier's accuracy on that language (loss-weighted
decoding; Escalera, Pujol and Radeva, 2010). This tolerates a few misclassified bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    xxhash64,
)

from condolake.functions.once import evaluate_once
from condolake.llm.rows import pack_rows, unpack_rows, with_bytes
from condolake.llm.workers import make_arrow_udf
from condolake.operators.frames import constant_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
SNIPPET_BYTES = 48

_BUCKET_BITS = 16
# Byte masks and odd hash multipliers for bigrams, trigrams and 4-grams.
_GRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
_PADDING = bytes(3)
# Map non-letter ASCII bytes to 0. All-zero n-grams hash to bucket 0, whose weight is always zero.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 0 for byte in range(256)
)
_BYTES_PER_STEP = 1 << 14
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_EPOCHS = 2
_BATCH_SNIPPETS = 512
_MIN_STEPS = 60
_LEARNING_RATE = 0.08


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    Attributes:
        code: Code matrix of -1/+1 values, with one row per language.
        weights: Classifier weights, with one row per n-gram bucket and one column per bit.
        trust: Decoding weight of each bit's loss for each language. Same shape as ``code``.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return per-bit log-odds scaled to one snippet's length; shorter texts are not rescaled."""
        normalized = _normalize_text(text)
        total = np.zeros(self.code.shape[1])
        for start in range(0, len(normalized) - len(_PADDING), _BYTES_PER_STEP):
            ngrams = _hash_ngrams(
                normalized[start : start + _BYTES_PER_STEP + len(_PADDING)]
            ).ravel()
            total += np.ones(len(ngrams), np.float32) @ self.weights.take(
                ngrams, axis=0
            )
        return total / max(1, (len(normalized) - normalized.count(0)) / SNIPPET_BYTES)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities, highest for the nearest codeword."""
        loss = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        loss += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        # Codewords differ in about half their bits, so twice the loss gap approximates the log-odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame, max_snippets: int = 60_000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

    The result is independent of row order and partitioning.

    Args:
        max_snippets: Maximum training sample size. Snippets of ``SNIPPET_BYTES`` bytes are
            sampled from anywhere in the texts and balanced across languages.
    """
    languages, sample = _sample_snippets(labelled_df, max_snippets)
    code = build_output_code(len(languages))
    labels = sample["label"].to_numpy()
    width = SNIPPET_BYTES + 2 * len(_PADDING)
    ngrams = np.zeros(
        (len(labels), len(_GRAM_MASKS) * (width - len(_PADDING))), np.uint16
    )
    for row, snippet in zip(ngrams, sample["snippet"].to_pylist(), strict=True):
        normalized = _normalize_text(snippet.decode(errors="ignore"))
        row[:] = _hash_ngrams(normalized[:width].ljust(width, b"\0")).ravel()
    weights, is_correct = _fit_bit_classifiers(ngrams, code[labels])
    n_correct = np.ones(code.shape)
    np.add.at(n_correct, labels, is_correct)
    return LanguageModel(
        languages, code, weights, n_correct / n_correct.sum(axis=1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag to every row.

    Predictions use only ``text``. Null texts and texts without letters get ``und`` with score 0
    and are not ambiguous. The same applies to all texts if the training set was empty. Ties are
    broken by language sort order.

    Args:
        min_score_gap: A text is ambiguous if its top two scores differ by less than this.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_arrow_udf(
        spark,
        lambda texts: _predict(broadcast_model.value, texts, min_score_gap),
        "struct<lang_pred: string, score: double, ambiguous: boolean>",
    )
    predictions = pack_rows(docs, found=evaluate_once(predict_udf("text"))).select(
        "row", "found.*"
    )
    return unpack_rows(predictions, "lang_pred", "score", "ambiguous")


def build_output_code(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or else pick the best-separated random code."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << max(0, n_languages - 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    shape = (n_languages, math.ceil(10 * math.log2(n_languages)))
    rng = np.random.default_rng(0)
    codes = (rng.choice([-1.0, 1.0], shape) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _normalize_text(text: str) -> bytes:
    return (
        _PADDING + text.lower().encode().translate(_LETTER_TRANSLATION_TABLE) + _PADDING
    )


def _hash_ngrams(normalized: bytes) -> np.ndarray:
    """Return the hash bucket of the n-gram at each position, with one row per n-gram length."""
    windows = np.ndarray(
        len(normalized) - len(_PADDING), "<u4", normalized, strides=(1,)
    ).copy()
    return (windows & _GRAM_MASKS) * _GRAM_MULTIPLIERS >> (32 - _BUCKET_BITS)


def _sample_snippets(
    labelled_df: DataFrame, max_snippets: int
) -> tuple[tuple[str, ...], pa.Table]:
    """Return the sorted languages and shuffled, distinct snippets labelled by language index."""
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        col("lang").cast("string"),
        col("text").cast("binary"),
        ceil(octet_length("text") / SNIPPET_BYTES).cast("int").alias("snippets"),
        xxhash64("text").alias("text_hash"),
    )
    lang_counts = sorted(
        valid_df.groupBy("lang").agg(F.sum("snippets")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sampling_rates = constant_rows(
        labelled_df.sparkSession,
        (
            {
                "lang": lang,
                "label": label,
                "rate": max_snippets / len(lang_counts) / n_snippets,
            }
            for label, (lang, n_snippets) in enumerate(lang_counts)
        ),
        "lang string, label int, rate double",
    )
    sampled_indices = F.filter(
        sequence(lit(0), col("snippets") - 1),
        lambda idx: xxhash64("text_hash", idx) / 2.0**64 + 0.5 < col("rate"),
    )

    def extract_snippets(text: Column) -> Column:
        return transform(
            sampled_indices,
            lambda idx: substring(text, idx * SNIPPET_BYTES + 1, SNIPPET_BYTES),
        )

    sample = (
        valid_df.join(broadcast(sampling_rates), "lang")
        .select(
            "label", explode(with_bytes(col("text"), extract_snippets)).alias("snippet")
        )
        .distinct()
        .orderBy(xxhash64("label", "snippet"))
        .limit(max_snippets)
    )
    return tuple(lang for lang, _ in lang_counts), sample.toArrow()


def _fit_bit_classifiers(
    ngrams: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per bit with AdaGrad.

    Returns the weights and a mask of the targets predicted correctly in the last epoch.
    """
    weights = np.zeros((1 << _BUCKET_BITS, targets.shape[1]), np.float32)
    grad_sq_sum = np.ones_like(weights)
    is_correct = np.zeros(targets.shape, bool)
    batch_starts = list(range(0, len(ngrams), _BATCH_SNIPPETS))
    for start in batch_starts * max(_EPOCHS, _MIN_STEPS // max(1, len(batch_starts))):
        batch = slice(start, start + _BATCH_SNIPPETS)
        signed_margins = targets[batch] * weights.take(ngrams[batch].T, axis=0).sum(
            axis=0
        )
        is_correct[batch] = signed_margins > 0
        residuals = targets[batch] * (1 - np.tanh(signed_margins / 2)) / 2
        buckets = ngrams[batch].ravel().astype(np.intp)
        grad = np.zeros_like(weights)
        for bit, bit_residuals in enumerate(residuals.T):
            grad[:, bit] = np.bincount(
                buckets, bit_residuals.repeat(ngrams.shape[1]), len(weights)
            )
        grad[0] = 0
        grad_sq_sum += grad**2
        weights += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return weights, is_correct


def _predict(model: LanguageModel, texts: pa.Array, min_score_gap: float) -> pa.Array:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    ambiguous = np.zeros(len(texts), bool)
    valid_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, r"\p{L}")
    ).to_pylist()
    if valid_indices and model.languages:
        probs = model.decode(
            np.array([model.margins(texts[idx].as_py()) for idx in valid_indices])
        )
        second, best = np.sort(np.pad(probs, [(0, 0), (1, 0)]), axis=1)[:, -2:].T
        langs[valid_indices] = np.array(model.languages, object)[probs.argmax(axis=1)]
        scores[valid_indices], ambiguous[valid_indices] = (
            best.round(6),
            best - second < min_score_gap,
        )
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), scores, ambiguous],
        ["lang_pred", "score", "ambiguous"],
    )
