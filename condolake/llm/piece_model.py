"""Load a SentencePiece model file into arrays for encoding and decoding."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER_SPEC = 1, 2
_PIECE_TYPE = _MODEL_TYPE = 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_MEMO_BITS = 20


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary whose pieces do not cross word boundaries.

    Attributes:
        alphabet: Sorted code points of the single-character pieces. A character's *symbol* is
            its index in this array plus one, or 0 if it is out of vocabulary.
        matchable: The ids of the pieces that encoding can produce from text.
        spellings: The symbols of each matchable piece, padded with 0.
        byte_ids: The piece id for each byte of an unknown character; empty without byte fallback.
        surfaces: The decoded bytes of each piece id.
        opens_with_space: Whether a piece, when first in a text, starts with the dummy prefix
            space added by encoding.
        merges: The merge rules of a BPE model; None for a unigram model.
    """

    serialized: bytes
    scores: np.ndarray
    lengths: np.ndarray
    alphabet: np.ndarray
    matchable: np.ndarray
    spellings: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray
    surfaces: pa.Array
    opens_with_space: np.ndarray
    merges: MergeRules | None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        piece_types, model_type = _read_types(serialized)
        pieces = processor.id_to_piece(list(range(len(piece_types))))
        scores = np.array(
            processor.get_score(list(range(len(piece_types)))), np.float32
        )
        normal_vocab = {
            piece: id_
            for id_, piece in enumerate(pieces)
            if piece_types[id_] == _NORMAL
        }
        characters = sorted(set("".join(normal_vocab)))
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(f"{path} is not a unigram or BPE model of ordinary pieces")
        if set(characters) - set(normal_vocab) or any(
            SPACE_MARK in p.lstrip(SPACE_MARK) for p in normal_vocab
        ):
            raise ValueError(
                f"{path} has pieces that span words or hold unknown characters"
            )

        merges = MergeRules(normal_vocab, scores) if model_type == _BPE else None
        matchable = merges.reachable if merges else list(normal_vocab.values())
        symbols = {character: index + 1 for index, character in enumerate(characters)}
        piece_symbols = np.zeros(
            (len(matchable), max(map(len, normal_vocab))), np.uint16
        )
        for row, id_ in zip(piece_symbols, matchable, strict=True):
            row[: len(pieces[id_])] = [symbols[character] for character in pieces[id_]]
        surfaces = [processor.decode([id_]).encode() for id_ in range(len(pieces))]
        for piece, id_ in normal_vocab.items():
            surfaces[id_] = piece.replace(SPACE_MARK, " ").encode()
        byte_ids = [
            pieces.index(f"<0x{byte:02X}>")
            for byte in range(256 * (_BYTE in piece_types))
        ]
        for byte, id_ in enumerate(byte_ids):
            surfaces[id_] = bytes([byte])
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        return cls(
            serialized=serialized,
            scores=scores,
            lengths=np.array([len(piece) for piece in pieces], np.int32),
            alphabet=np.array([ord(character) for character in characters], np.uint32),
            matchable=np.array(matchable, np.int32),
            spellings=piece_symbols,
            unknown_id=processor.unk_id(),
            byte_ids=np.array(byte_ids, np.int32),
            surfaces=pa.array(surfaces, pa.binary()),
            opens_with_space=np.array(
                [adds_dummy_prefix and piece[0] == SPACE_MARK for piece in pieces]
            ),
            merges=merges,
        )

    @property
    def no_piece(self) -> int:
        """Sentinel id used as the predecessor of a word's first piece."""
        return len(self.scores)

    @cached_property
    def normalizer(self) -> SentencePieceProcessor:
        """SentencePiece processor used only to apply the model's character normalisation map."""
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def symbol_of(self) -> np.ndarray:
        """Lookup table from code point to symbol."""
        table = np.zeros(0x110000, np.uint16)
        table[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
        return table


class MergeRules:
    """Determines which pieces can be adjacent in a BPE encoding.

    BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost on ties.
    A piece sequence is a valid encoding if and only if every adjacent pair, encoded on its own,
    yields the same pair (Berglund and van der Merwe, 2023). This reduces BPE to a path search.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores) + 1
        piece_scores = {piece: float(scores[id_]) for piece, id_ in ids.items()}
        merge_scores = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        merge_scores[self._size**2] = -math.inf
        self._pairs = np.array(sorted(merge_scores))
        self._pair_scores = np.array(
            [merge_scores[pair] for pair in sorted(merge_scores)], np.float32
        )

        # For each merge step of a piece, record its first and last parts and the next merge score.
        shape = (self._size, max(map(len, ids)))
        self._first, self._last = np.full((2, *shape), len(scores), np.int32)
        self._next_score = np.full(shape, -math.inf, np.float32)
        self.reachable = []
        for piece, id_ in ids.items():
            for step, (parts, score) in enumerate(_merge_steps(piece, piece_scores)):
                self._first[id_, step], self._last[id_, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                self._next_score[id_, step] = score
                if len(parts) == 1:
                    self.reachable.append(id_)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent. Recent results are cached."""
        pairs = left.astype(np.int64) * self._size + right
        slots = (pairs * 0x2545F4914F6CDD1D >> 40) & (len(self._memo) - 1)
        entries = self._memo[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._replay(
                *np.divmod(new_pairs, self._size)
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        return (entries & 1).astype(bool)

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's internal merges; return False if a cross-piece merge applies first."""
        is_valid_pair = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = left * self._first.shape[1]
        right = right * self._first.shape[1]
        while len(active):
            pair = self._last.take(left).astype(
                np.int64
            ) * self._size + self._first.take(right)
            index = np.searchsorted(self._pairs, pair)
            cross_score = np.where(
                self._pairs[index] == pair, self._pair_scores[index], -np.inf
            )
            left_score = self._next_score.take(left)
            right_score = self._next_score.take(right)
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid_pair[active[merges_across]] = False
            is_pending = ~merges_across & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active = active[is_pending]
            left = left[is_pending]
            right = right[is_pending]
        return is_valid_pair


def _merge_steps(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the parts before each BPE merge with that merge's score, then the final parts."""
    parts = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        best_score = max(pair_scores, default=-math.inf)
        yield parts, best_score
        if best_score == -math.inf:
            return
        index = pair_scores.index(best_score)
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]


def _read_types(serialized: bytes) -> tuple[list[int], int]:
    """Parse the piece types and model type, which the SentencePiece API does not expose."""
    fields = list(_iter_protobuf_fields(serialized))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECES
    ]
    trainer_spec = dict(
        _iter_protobuf_fields(
            b"".join(value for number, value in fields if number == _TRAINER_SPEC)
        )
    )
    return [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces], trainer_spec.get(
        _MODEL_TYPE, _UNIGRAM
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 128:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits * 128 + message[offset] - 128, end
