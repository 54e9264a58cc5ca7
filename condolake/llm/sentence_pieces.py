"""Shuffle-free SentencePiece encoding and decoding for DataFrames.

BPE models produce the same token ids as the ``sentencepiece`` library; unigram models produce
the ids of the highest-scoring path. Pieces never cross word boundaries, so each task indexes
only the uncached words in a batch; see :mod:`condolake.llm.piece_lattice`.
"""

from __future__ import annotations

import re
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from condolake.llm.piece_lattice import encode_words
from condolake.llm.piece_model import SPACE_MARK, PieceModel
from condolake.llm.rows import pack_rows, unpack_rows
from condolake.llm.word_cache import CHUNK_BYTES, WordCache, cache_of_job
from condolake.llm.workers import (
    unflatten_bytes,
    flatten_bytes,
    slices_by_size,
    chunk_texts,
    make_arrow_udf,
)

_CACHE_BYTES = 16 << 20
_IDS_PER_CHUNK = 1 << 18
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encode and decode text with a SentencePiece model broadcast to the executors.

    Both operations preserve all rows, including duplicates. Empty input yields empty output.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._spark = spark
        self._model = spark.sparkContext.broadcast(PieceModel.load(model_path))

    def encode(self, docs: DataFrame, text_col: Column | str = "text") -> DataFrame:
        """Add token ``ids`` for the full text, without BOS/EOS. Null is treated as empty."""
        model, job_id = self._model, uuid.uuid4().hex

        def encode(texts: pa.Array) -> pa.Array:
            return encode_texts(model.value, texts, cache_of_job(job_id, _CACHE_BYTES))

        return docs.withColumn(
            "ids", make_arrow_udf(self._spark, encode, "array<int>")(text_col)
        )

    def encode_and_check(self, docs: DataFrame) -> DataFrame:
        """Add token ``ids`` and a ``round_trip`` flag that is true if they decode to ``text``.

        Encoding and decoding share one UDF call, so the ids are sent to the JVM only once.
        """
        model, job_id = self._model, uuid.uuid4().hex

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encode_texts(model.value, texts, cache_of_job(job_id, _CACHE_BYTES))
            is_lossless = pc.equal(
                decode_ids(model.value, ids), pc.fill_null(texts, "")
            )
            return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])

        round_trip_udf = make_arrow_udf(
            self._spark, encode_and_verify, "ids array<int>, round_trip boolean"
        )
        return unpack_rows(
            pack_rows(docs, found=round_trip_udf("text")).select("row", "found.*"),
            "ids",
            "round_trip",
        )

    def decode(self, docs: DataFrame, ids_col: Column | str = "ids") -> DataFrame:
        """Decode each array of token ids into a ``decoded`` text column.

        A null array is treated as empty. Null and out-of-vocabulary ids decode as the unknown
        piece, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        model = self._model

        def decode(id_lists: pa.Array) -> pa.Array:
            return decode_ids(model.value, id_lists)

        return docs.withColumn(
            "decoded", make_arrow_udf(self._spark, decode, "string")(ids_col)
        )


def encode_texts(model: PieceModel, texts: pa.Array, cache: WordCache) -> pa.ListArray:
    """Encode a batch of texts into token ids."""
    return pa.concat_arrays(
        [
            cache.encode(
                _normalize_and_split(model, chunk), partial(encode_words, model)
            )
            for chunk in chunk_texts(texts, CHUNK_BYTES)
        ]
    )


def decode_ids(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode a batch of token id lists into texts."""
    lengths = pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
    chunks = slices_by_size(lengths, _IDS_PER_CHUNK)
    return pa.concat_arrays(
        [_decode(model, id_lists[chunk], lengths[chunk]) for chunk in chunks]
    )


def _normalize_and_split(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Normalize each text and split it into words before every run of whitespace markers."""
    normalize = model.normalizer.normalize
    normalized = [normalize(text) for text in texts.cast(pa.binary()).to_pylist()]
    data, offsets = flatten_bytes(pa.array(normalized, pa.binary()))
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    markers = np.flatnonzero(data == first_byte)
    markers = markers[
        (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers[np.diff(markers, prepend=-1) != len(SPACE_MARK.encode())]] = (
        is_boundary[offsets]
    ) = True
    word_offsets = np.flatnonzero(is_boundary)
    words = unflatten_bytes(data, word_offsets).view(pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)


def _decode(model: PieceModel, id_lists: pa.ListArray, lengths: np.ndarray) -> pa.Array:
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = flatten_bytes(model.surfaces.take(ids))
    text_offsets = piece_offsets[np.append(0, np.cumsum(lengths))]
    starts = text_offsets[:-1].copy()
    ends = text_offsets[1:]
    is_nonempty = starts < ends
    first_nonempty_piece = (
        np.searchsorted(piece_offsets, starts[is_nonempty], side="right") - 1
    )
    starts[is_nonempty] += model.opens_with_space[ids[first_nonempty_piece]]
    # Control pieces decode to nothing, but a multi-byte UTF-8 sequence must not span one.
    control_offsets = piece_offsets[:-1][
        (np.diff(piece_offsets) == 0) & (piece_offsets[1:] < len(data))
    ]
    data = data.copy()
    data[control_offsets[data[control_offsets] & 0xC0 == 0x80]] = 0xFF
    content = data.tobytes()
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array(
        [_decode_utf8(content[start:end]) for start, end in ranges], pa.string()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
