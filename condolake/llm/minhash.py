"""Shingling, b-bit MinHash sketches (Li and König, 2010) and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from condolake.llm.workers import Batches

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature binary"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512
_COLUMNS_PER_PRODUCT = 4096
# Pairs estimated up to this many standard deviations below the threshold are still verified.
_ESTIMATE_TOLERANCE = 5.5


@dataclass(frozen=True)
class MinHashSimilarity:
    """Similarity threshold and MinHash sketch settings for near-duplicate detection.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. Its shingle set
    holds the distinct n-grams of ``shingle_words`` words. A shorter text is a single shingle.

    Attributes:
        threshold: Minimum Jaccard similarity of the shingle sets for two texts to match.
        permutations: Number of MinHash values per sketch. Must be a multiple of 64.
        bits: Number of low bits of each MinHash value stored in the signature.
        max_miss: Maximum LSH false negative rate: the probability that two sets exactly at the
            threshold share no band. The rate drops sharply for more similar sets.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.permutations < 64 or self.permutations % 64 or not 1 <= self.bits <= 16:
            raise ValueError(
                "permutations must be a multiple of 64, and bits from 1 to 16"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest LSH band size that satisfies ``max_miss``, which minimises false positives."""
        valid_sizes = (
            n_rows
            for n_rows in range(1, self.permutations + 1)
            if (1 - self.threshold**n_rows) ** (self.permutations // n_rows)
            <= self.max_miss
        )
        return max(valid_sizes, default=1)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width)), strict=False))

    def sketch(self, batches: Batches) -> Batches:
        """Drop the binary ``text`` column and append the ``SKETCH_SCHEMA`` columns.

        Identical shingle sets have identical digests. The signature is packed in bit planes,
        starting with the lowest bit of every MinHash value.
        """
        for batch in batches:
            minhashes = np.empty((len(batch), self.permutations), np.uint32)
            sizes, digests = [], []
            for row, text in zip(minhashes, batch["text"], strict=True):
                hashes = self._shingle_hashes(text.as_py())
                row[:] = self._minima(hashes)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes))
            planes = [
                np.packbits(minhashes & (1 << bit) != 0, axis=1)
                for bit in range(self.bits)
            ]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in batch.column_names
                        if name != "text"
                    },
                    "n_shingles": sizes,
                    "digest": digests,
                    "bands": list(self._band_keys(minhashes)),
                    "signature": [row.tobytes() for row in np.hstack(planes)],
                }
            )

    def estimate(self, signatures: Sequence[bytes], n_rows: int) -> np.ndarray:
        """Estimate the Jaccard similarity of the first ``n_rows`` signatures to all signatures.

        MinHash values match if no bit plane differs. The estimate corrects for distinct values
        colliding with probability ``1 / 2**bits``.
        """
        shape = (len(signatures), self.bits, self.permutations // 64)
        words = np.frombuffer(b"".join(signatures), np.uint64).reshape(shape).T.copy()
        mismatch_counts = np.zeros((n_rows, len(signatures)), np.uint16)
        for planes in words:
            mismatch_bits = np.bitwise_or.reduce(
                planes[:, :n_rows, None] ^ planes[:, None, :]
            )
            mismatch_counts += np.bitwise_count(mismatch_bits)
        return 1 - mismatch_counts / np.float32(
            self.permutations * (1 - 0.5**self.bits)
        )

    def may_be_linked(self, signatures: Sequence[bytes], n_rows: int) -> np.ndarray:
        """Flag candidate pairs whose :meth:`estimate` is above the threshold or within tolerance."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        std_dev = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )
        return (
            self.estimate(signatures, n_rows)
            >= self.threshold - _ESTIMATE_TOLERANCE * std_dev
        )

    def linked(self, texts: Sequence[bytes], n_rows: int) -> np.ndarray:
        """Match the first ``n_rows`` texts against all other texts by exact Jaccard similarity."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_ids, _ = pd.factorize(
            np.fromiter(chain.from_iterable(shingle_sets), object, sizes.sum())
        )
        is_shared = np.bincount(shingle_ids) > 1
        text_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
            is_shared[shingle_ids]
        ]
        shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

        intersection = np.zeros((n_rows, len(shingle_sets)), np.int64)
        for start in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
            width = min(_COLUMNS_PER_PRODUCT, is_shared.sum() - start)
            in_chunk = (shingle_ids >= start) & (shingle_ids < start + width)
            incidence = np.zeros((len(shingle_sets), width), np.float32)
            incidence[text_indices[in_chunk], shingle_ids[in_chunk] - start] = 1
            intersection += (incidence[:n_rows] @ incidence.T).astype(np.int64)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        union = sizes[:n_rows, None] + sizes - intersection
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(0).integers(0, 2**32, self.permutations, np.uint32)
            | 1
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of :meth:`shingles`."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = _mix_hash(hashes[:-1]) + word_hashes[offset:]
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        minhashes = np.full(self.permutations, 2**32 - 1, np.uint32)
        hashes32 = (hashes >> 32).astype(np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
            permuted = (
                hashes32[start : start + _SHINGLES_PER_STEP, None] * self._multipliers
            )
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        # A product's low bits depend only on the operands' low bits, so XOR in the middle bits.
        return minhashes ^ (minhashes >> 13)

    def _band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        n_bands = self.permutations // self.band_rows
        keys = np.arange(1, n_bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = _mix_hash(keys) + minhashes[:, row * n_bands : (row + 1) * n_bands]
        return keys.view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)
