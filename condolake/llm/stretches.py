"""Use winnowing to find candidate segments that may contain duplicate byte windows.

A window's *anchor* is its minimum-hash substring of one third the window length
(Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor at the same offset.
Consecutive windows sharing an anchor form a *segment*, and each window belongs to exactly one. A
segment with a unique anchor therefore cannot contain a duplicate window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lag, lead, lit, when

from condolake.llm.rows import WINDOW_ROW_COST
from condolake.llm.workers import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    slices_by_size,
)
from condolake.operators.skew import find_hot_keys, has_hot_key
from condolake.runtime import materialize

TEXT_KEY = ["doc_key", "text_hash"]

_SCHEMA = (
    "doc_key bigint, text_hash bigint, start int, size int, anchor_offset int, anchor bigint, "
    "digest binary, copied boolean"
)
_CHUNK_BYTES = 1 << 17
_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**32, 256, np.uint32)
_HASH_MULTIPLIER = 0x9E3779B1


def find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return segments that share an anchor: text key, ``start``, ``size`` and ``anchor_offset``.

    ``copied`` flags exact duplicates, compared by 128-bit digest. ``contested`` flags one
    representative of each distinct segment in an anchor group that has non-duplicate segments;
    only these still need to be sorted.

    Args:
        texts: DataFrame with the ``TEXT_KEY`` columns and a binary ``text`` column.
    """
    segments = materialize(
        map_batches(texts, partial(_segment_batches, window=window), _SCHEMA)
    )
    representatives = segments.filter("digest IS NOT NULL")
    # Salt hot anchors by digest to limit skew; assume they are contested without a full group scan.
    is_hot = has_hot_key(
        ["anchor"], find_hot_keys(representatives, ["anchor"], WINDOW_ROW_COST)
    )
    digest_window = Window.partitionBy("anchor", "split").orderBy("digest")
    full_frame = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    needs_comparison = (count("*").over(full_frame) > 1) & ~bool_and("copied").over(
        full_frame
    )
    flagged_segments = (
        representatives.withColumn("split", when(is_hot, F.hash("digest")))
        .withColumns(
            {
                "follows": lag("digest").over(digest_window).eqNullSafe(col("digest")),
                "followed": lead("digest")
                .over(digest_window)
                .eqNullSafe(col("digest")),
            }
        )
        .withColumn("copied", expr("copied OR follows OR followed"))
        .withColumn("contested", ~col("follows") & (is_hot | needs_comparison))
    )
    batch_duplicates = segments.filter("digest IS NULL").withColumn(
        "contested", lit(False)
    )
    columns = [*TEXT_KEY, "start", "size", "anchor_offset", "copied", "contested"]
    return (
        flagged_segments.filter("copied OR contested")
        .select(columns)
        .union(batch_duplicates.select(columns))
    )


def _segment_batches(batches: Batches, window: int) -> Batches:
    """Yield all segments. Only the first occurrence in a batch keeps its anchor and digest."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        chunk_segments = [
            _segment_texts(
                batch[chunk], data, offsets[chunk.start : chunk.stop + 1], window
            )
            for chunk in slices_by_size(np.diff(offsets), _CHUNK_BYTES)
            if offsets[chunk.stop] - offsets[chunk.start] >= window
        ]
        if not chunk_segments:
            continue
        segments = pa.concat_batches(chunk_segments)
        digest_ids = segments["digest"].dictionary_encode().indices.to_numpy()
        is_duplicate = (
            digest_ids <= np.append(-1, np.maximum.accumulate(digest_ids))[:-1]
        )
        first_indices = pa.array(np.arange(len(digest_ids)), mask=is_duplicate)
        columns = dict(zip(segments.column_names, segments.columns, strict=True))
        columns |= {
            name: columns[name].take(first_indices) for name in ("anchor", "digest")
        }
        yield pa.record_batch(
            {**columns, "copied": np.bincount(digest_ids)[digest_ids] > 1}
        )


def _segment_texts(
    texts: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    anchor_bytes = max(1, window // 3)
    hashes_per_window = window - anchor_bytes + 1
    hashes = _sliding_reduce(_BYTE_HASHES.take(data), anchor_bytes, _combine_hashes)
    min_hashes = _sliding_reduce(
        hashes, hashes_per_window, lambda left, right, _: np.minimum(left, right)
    )

    # A segment ends when a lower hash enters the window, its anchor leaves it, or the text ends.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(min_hashes)] = (min_hashes[1:] != min_hashes[:-1]) | (
        min_hashes == hashes[: len(min_hashes)]
    )[:-1]
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    is_boundary[offsets] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    is_valid = bounds[:-1] < start_limits[text_indices]
    starts, ends, text_indices = (
        bounds[:-1][is_valid],
        bounds[1:][is_valid] + window - 1,
        text_indices[is_valid],
    )
    anchor_starts = starts + sliding_window_view(hashes, hashes_per_window)[
        starts
    ].argmin(axis=1)

    content = data.tobytes()
    anchor_hashes = _compute_digests(
        xxhash.xxh3_64_digest, content, anchor_starts, anchor_starts + anchor_bytes
    )
    digests = _compute_digests(xxhash.xxh3_128_digest, content, starts, ends)
    return pa.record_batch(
        {
            **{name: texts[name].take(text_indices) for name in TEXT_KEY},
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor_offset": (anchor_starts - starts).astype(np.int32),
            "anchor": anchor_hashes.view(np.int64),
            "digest": unflatten_bytes(digests, 16 * np.arange(len(starts) + 1)),
        }
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    return left * np.uint32(pow(_HASH_MULTIPLIER, distance, 2**32)) + right


def _compute_digests(
    hash_fn: Callable[[bytes], bytes],
    content: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.frombuffer(
        b"".join([hash_fn(content[start:end]) for start, end in ranges]), np.uint8
    )
