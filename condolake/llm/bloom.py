"""Blocked Bloom filters over 64-bit hashes, built with Spark and probed inside tasks.

Each hash selects a block of four 64-bit words and sets one bit per word (Putze, Sanders and
Singler, 2007), so a probe touches a single cache line. The number of blocks is a power of two,
so a filter can be folded into a smaller one without losing members. Folding caps the broadcast
size at ``max_bytes``: more keys raise the false positive rate but never cause false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    expr,
    shiftright,
    transform,
    when,
    xxhash64,
    zip_with,
)

from condolake.llm.workers import Batches, map_batches, make_arrow_udf

DEFAULT_MAX_BYTES = 32 << 20
BITS_PER_KEY = 16

_WORDS_PER_BLOCK = 4
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_MAX_SHARD_BITS = 1 << 28


class BloomFilter:
    """A broadcast filter of at most ``max_bytes``. Build one with :meth:`of` or :meth:`repeats`."""

    def __init__(self, set_bits_df: DataFrame, n_bits: int, max_bytes: int):
        max_bits = max(_BLOCK_BITS, 1 << (8 * max_bytes).bit_length() - 1)
        words = np.zeros(min(n_bits, max_bits) // 64, np.int64)
        nonzero_words = (
            set_bits_df.groupBy((shiftright("bit", 6) % len(words)).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self.size_in_bytes = words.nbytes
        self._spark = set_bits_df.sparkSession
        self._words = self._spark.sparkContext.broadcast(words)

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_bytes: int = DEFAULT_MAX_BYTES
    ) -> BloomFilter:
        """Build a filter containing the ``key`` of every row."""
        n_bits = _required_bits(df.count())
        hashes_df = df.select(xxhash64(key))
        set_bits_df = map_batches(
            hashes_df, partial(_emit_bit_positions, n_bits=n_bits), "bit bigint"
        )
        return cls(set_bits_df, n_bits, max_bytes)

    @classmethod
    def repeats(
        cls, df: DataFrame, key: Column, max_bytes: int = DEFAULT_MAX_BYTES
    ) -> BloomFilter:
        """Build a filter containing every ``key`` that occurs in more than one row.

        All keys are inserted into an intermediate filter, and those that already test positive
        are added to the result. The result therefore contains all duplicate keys and under 0.1%
        of the unique ones. The intermediate filter grows with the input, so it is sharded across
        the executors: each task sends its hashes to the shards that own their blocks.
        """
        n_bits = _required_bits(df.count())
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shard_bits = min(
            _MAX_SHARD_BITS, max(_BLOCK_BITS, n_bits >> n_partitions.bit_length())
        )

        def emit_duplicate_bits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _emit_bit_positions(
                _find_probable_duplicates(batches, shard_bits), n_bits
            )

        sharded_df = map_batches(
            df.select(xxhash64(key)),
            partial(_group_hashes_by_shard, n_bits=n_bits, shard_bits=shard_bits),
            "shard bigint, hashes array<bigint>",
        )
        set_bits_df = sharded_df.groupBy("shard").applyInArrow(
            emit_duplicate_bits, "bit bigint"
        )
        return cls(set_bits_df, n_bits, max_bytes)

    def may_hold(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``. False means it is definitely absent.

        ``key`` must have the same data type as the inserted keys.
        """
        words = self._words

        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(_probe(words.value, hashes.to_numpy()))

        return make_arrow_udf(self._spark, probe, "boolean")(xxhash64(key))

    def possible_members(self, keys: Column) -> Column:
        """Return the elements of the non-null array ``keys`` that the filter might contain."""
        words = self._words

        def probe_each(hashes: pa.Array) -> pa.Array:
            offsets = pc.subtract(hashes.offsets, hashes.offsets[0])
            hits = _probe(words.value, hashes.flatten().to_numpy())
            return pa.ListArray.from_arrays(offsets, hits)

        hashes = transform(keys, lambda key: xxhash64(key))
        hits = make_arrow_udf(self._spark, probe_each, "array<boolean>")(hashes)
        return array_compact(zip_with(keys, hits, lambda key, hit: when(hit, key)))


def _required_bits(n_keys: int) -> int:
    return max(_BLOCK_BITS, 1 << (n_keys * BITS_PER_KEY - 1).bit_length())


def _bit_positions(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return one row of bit positions per hash.

    The low bits of a hash select the bit within each word; the higher bits select the block.
    """
    word = np.arange(_WORDS_PER_BLOCK)
    block = (hashes[:, None] >> 6 * _WORDS_PER_BLOCK) & (n_bits // _BLOCK_BITS - 1)
    return block * _BLOCK_BITS + word * 64 + ((hashes[:, None] >> 6 * word) & 63)


def _probe(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions = _bit_positions(hashes, 64 * len(words))
    return ((words[positions >> 6] >> (positions & 63)) & 1).all(axis=1)


def _emit_bit_positions(batches: Batches, n_bits: int) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"bit": _bit_positions(batch[0].to_numpy(), n_bits).ravel()}
        )


def _group_hashes_by_shard(batches: Batches, n_bits: int, shard_bits: int) -> Batches:
    """Group each batch's hashes by shard, keeping at most two occurrences of a hash per batch."""
    for batch in batches:
        hashes, counts = np.unique(batch[0].to_numpy(), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(counts, 2))
        shard_ids = _bit_positions(hashes, n_bits)[:, 0] // shard_bits
        order = np.argsort(shard_ids)
        unique_shards, offsets = np.unique(shard_ids[order], return_index=True)
        hash_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(shard_ids)), hashes[order]
        )
        yield pa.record_batch({"shard": unique_shards, "hashes": hash_lists})


def _find_probable_duplicates(batches: Batches, shard_bits: int) -> Batches:
    """Populate one shard, yielding hashes that repeat within a batch or already test positive."""
    words = np.zeros(shard_bits // 64, np.int64)
    for batch in batches:
        hashes, counts = np.unique(
            batch["hashes"].flatten().to_numpy(), return_counts=True
        )
        yield pa.record_batch({"hash": hashes[(counts > 1) | _probe(words, hashes)]})
        positions = _bit_positions(hashes, shard_bits).ravel()
        np.bitwise_or.at(words, positions >> 6, 1 << (positions & 63))
